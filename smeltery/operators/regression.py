"""Ridge regression for large datasets with few feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.sizing import materialize

HASH_BUCKETS = 1 << 13
L2_PENALTY_ROWS = 2.0


def with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add a hashed ``features`` vector. No vocabulary is collected, and null or unseen values have no effect."""
    return FeatureHasher(
        numFeatures=HASH_BUCKETS, inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def fit_ridge(
    estimator: Estimator,
    df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    default_labels: Sequence[float],
) -> Model:
    """Fit an L2-regularized linear or logistic regression of ``label`` on ``feature_cols``.

    Identical rows are aggregated first, so the solver iterates over weighted rows instead of the full dataset.
    The penalty is equivalent to a fixed number of rows, so it shrinks the coefficients of rare values most.
    If the input is empty, the model is fitted to ``default_labels`` and predicts their mean.
    """
    weighted_df = materialize(df.groupBy(*feature_cols, label.alias("label")).count())
    total_weight = weighted_df.agg(F.sum("count")).first()[0]
    if total_weight is None:
        total_weight = len(default_labels)
        defaults_df = df.sparkSession.range(1).select(
            F.explode(F.lit(list(default_labels))).alias("label")
        )
        weighted_df = weighted_df.unionByName(
            defaults_df.withColumn("count", F.lit(1)), allowMissingColumns=True
        )
    estimator.setParams(
        weightCol="count",
        regParam=L2_PENALTY_ROWS / total_weight,
        standardization=False,
        tol=1e-5,
    )
    return estimator.fit(with_features(weighted_df, feature_cols))
