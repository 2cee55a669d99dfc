"""Length-of-stay prediction for newly admitted patients.

Length of stay is roughly log-normal, so the model is a linear regression on log hours.
The back-transformed prediction is the median stay, which minimizes absolute error.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import create_temp_folder
from smeltery.functions.hashing import normalize_text
from smeltery.functions.times import at
from smeltery.operators.regression import fit_ridge, with_features
from smeltery.operators.sizing import materialize_if_needed
from smeltery.plans.admissions.feed import get_current_admissions, stay_hours
from smeltery.sources.datasets import load

TRAINING_CUTOFF = datetime(2026, 5, 15, tzinfo=timezone.utc)
DEFAULT_HOURS = 72


def train_stay_model(completed_stays: DataFrame, model_path: str) -> None:
    """Fit the model on admissions with positive ``actual_hours`` and save it. ``model_path`` must not exist yet."""
    features = _feature_columns()
    log_hours = F.round(F.log("actual_hours"), 1)
    training_data = completed_stays.withColumns(features)
    fit_ridge(
        LinearRegression(),
        training_data,
        list(features),
        log_hours,
        default_labels=[math.log(DEFAULT_HOURS)],
    ).save(model_path)


def predict_stays(admissions: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_hours`` using the saved model."""
    features = _feature_columns()
    scored = LinearRegressionModel.load(model_path).transform(
        with_features(admissions.withColumns(features), list(features))
    )
    return scored.select(
        *admissions.columns, F.exp(F.round("prediction", 6)).alias("predicted_hours")
    )


def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stays completed before 15 May 2026 and return predicted and actual hours for admissions since then."""
    feed = load(spark, data_dir, "patient_feed")
    admissions = materialize_if_needed(
        get_current_admissions(feed).withColumn("actual_hours", stay_hours())
    )
    cutoff = at(TRAINING_CUTOFF)
    model_path = f"{create_temp_folder(spark, 'stay-model')}/model"
    train_stay_model(
        admissions.filter(
            (F.col("actual_hours") > 0) & (F.col("discharge_time") < cutoff)
        ),
        model_path,
    )
    return predict_stays(
        admissions.filter(F.col("admission_time") >= cutoff), model_path
    )


def _feature_columns() -> dict[str, Column]:
    """Return the features available at admission. Text is normalized and out-of-range ages become null."""
    return {
        "_department": normalize_text("department"),
        "_gender": normalize_text("gender"),
        "_hospital": F.col("hospital_id").cast("string"),
        "_age": F.when(
            F.col("age").between(0, 120), F.round((F.col("age") - 50) / 50, 1)
        ),
    }
