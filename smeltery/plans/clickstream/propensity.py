"""Purchase propensity model: predict at a session's first product click whether it will convert."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import create_temp_folder
from smeltery.functions.hashing import normalize_text
from smeltery.functions.times import at
from smeltery.operators.regression import fit_ridge, with_features
from smeltery.operators.sizing import materialize_if_needed
from smeltery.operators.windows import sum_before
from smeltery.plans.clickstream.events import (
    first_event,
    is_event_type,
    get_session_steps,
)
from smeltery.sources.datasets import load

TRAINING_CUTOFF = datetime(2026, 6, 22, tzinfo=timezone.utc)
FEATURE_COLUMNS = (
    "device",
    "traffic_source",
    "product_category",
    "price_level",
    "browsing_depth",
)


def build_first_click_features(events: DataFrame) -> DataFrame:
    """Return ``started_at``, the ``purchased`` label and ``FEATURE_COLUMNS`` for each session with a product click.

    To avoid leakage, features use no data after the first click. The two numeric features are centred
    on typical values and discretized, so that many sessions share the same feature vector.
    """
    steps = get_session_steps(
        events,
        "device",
        "traffic_source",
        "product_category",
        "price",
        depth=sum_before(F.lit(1)),
    )
    sessions = steps.groupBy("session_id").agg(
        first_event("device", "traffic_source").alias("entry"),
        first_event(
            "product_category", "price", "depth", where=is_event_type("product_click")
        ).alias("click"),
        F.bool_or(is_event_type("purchase")).alias("purchased"),
    )
    price = F.col("click.price")
    return sessions.filter(F.col("click").isNotNull()).select(
        "session_id",
        F.col("entry.event_time").alias("started_at"),
        "purchased",
        normalize_text("entry.device").alias("device"),
        normalize_text("entry.traffic_source").alias("traffic_source"),
        normalize_text("click.product_category").alias("product_category"),
        F.when(price.between(20, 800), F.round((price - 400) / 250, 1)).alias(
            "price_level"
        ),
        (F.least("click.depth", F.lit(6)) - 3.0).alias("browsing_depth"),
    )


def train_propensity_model(sessions: DataFrame, path: str) -> None:
    """Fit a logistic regression on completed sessions and save it to ``path``, which must not exist yet."""
    label = F.col("purchased").cast("double")
    fit_ridge(
        LogisticRegression(), sessions, FEATURE_COLUMNS, label, default_labels=[0, 1]
    ).save(path)


def score_sessions(sessions: DataFrame, path: str) -> DataFrame:
    """Add ``score``, the purchase probability predicted by the saved model."""
    scored = LogisticRegressionModel.load(path).transform(
        with_features(sessions, FEATURE_COLUMNS)
    )
    return scored.select(
        *sessions.columns, F.round(vector_to_array("probability")[1], 6).alias("score")
    )


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on sessions started before 22 June 2026 and return the score and label of those started since."""
    sessions = materialize_if_needed(
        build_first_click_features(load(spark, data_dir, "clickstream_events"))
    )
    is_training = F.col("started_at") < at(TRAINING_CUTOFF)
    path = f"{create_temp_folder(spark, 'propensity-model')}/model"
    train_propensity_model(sessions.filter(is_training), path)
    return score_sessions(sessions.filter(~is_training), path).select(
        "session_id", "purchased", "score"
    )
