"""Order anomaly scoring against per-customer and per-product baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.expectations import passes_drop_rules
from smeltery.operators.sizing import materialize
from smeltery.plans.sales.model import (
    join_dimensions,
    get_latest_order_values,
    read_shop_tables,
    total_value,
)
from smeltery.plans.sales.rules import FRAUD_CONDITION, SILVER_RULES

PRIOR_ORDERS = 10
MIN_DEVIATION = 0.25
ANOMALY_THRESHOLD = 4.0

# Signal name -> (measure, grouping key). Each signal compares an order with the other orders in its group.
SIGNALS = {
    "quantity_for_product": ("quantity", "product_id"),
    "quantity_for_customer": ("quantity", "customer_id"),
    "value_for_customer": ("total_value", "customer_id"),
}


def score_orders(sales_df: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns, their maximum as ``score``, and an ``is_anomaly`` flag to each valid sale.

    Each signal is the z-score of the log-transformed measure within its group. The baseline is
    leave-one-out, so an outlier cannot mask itself by inflating the variance, and it excludes orders
    flagged ``over_fraud_limits``. Each group is smoothed with a prior of ``PRIOR_ORDERS`` shop-wide
    average orders, so new customers and products are scored against the global baseline.
    """
    orders_df = materialize(
        sales_df.withColumns(
            {"total_value": total_value(), "over_fraud_limits": F.expr(FRAUD_CONDITION)}
        )
    )

    def baseline_value(measure: str) -> Column:
        return F.when(~F.col("over_fraud_limits"), F.log(measure))

    def compute_baselines(key: str) -> DataFrame:
        moment_sums = [
            F.struct(
                *[
                    F.sum(term).alias(moment)
                    for moment, term in _moments(baseline_value(measure)).items()
                ]
            ).alias(name)
            for name, (measure, signal_key) in SIGNALS.items()
            if signal_key == key
        ]
        return orders_df.groupBy(key).agg(*moment_sums)

    global_moments = orders_df.agg(
        *[
            F.struct(F.avg(baseline_value(m)), F.avg(baseline_value(m) ** 2)).alias(
                name
            )
            for name, (m, _) in SIGNALS.items()
        ]
    ).first()

    def compute_z_score(name: str, measure: str) -> Column:
        leave_one_out = {
            moment: F.col(name)[moment] - term
            for moment, term in _moments(baseline_value(measure)).items()
        }
        global_mean, global_mean_square = (
            F.lit(moment).cast("double") for moment in global_moments[name]
        )
        count = leave_one_out["count"] + PRIOR_ORDERS
        mean = (leave_one_out["sum"] + PRIOR_ORDERS * global_mean) / count
        variance = (
            leave_one_out["squares"] + PRIOR_ORDERS * global_mean_square
        ) / count - mean**2
        return (F.log(measure) - mean) / F.sqrt(
            F.greatest(variance, F.lit(MIN_DEVIATION**2))
        )

    return (
        join_dimensions(
            orders_df, compute_baselines("customer_id"), compute_baselines("product_id")
        )
        .select(
            *orders_df.columns,
            *[
                compute_z_score(name, measure).alias(name)
                for name, (measure, _) in SIGNALS.items()
            ],
        )
        .withColumn("score", F.greatest(*SIGNALS, F.lit(0.0)))
        .withColumn("is_anomaly", F.col("score") >= ANOMALY_THRESHOLD)
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid order with an anomaly score, to detect fraud that stays below the fixed thresholds."""
    return score_orders(
        get_latest_order_values(read_shop_tables(spark, data_dir)).filter(
            passes_drop_rules(SILVER_RULES)
        )
    )


def _moments(value: Column) -> dict[str, Column]:
    """Return a value's contribution to the count, sum and sum of squares. Nulls contribute zero."""
    value_or_zero = F.coalesce(value, F.lit(0.0))
    return {
        "count": value.isNotNull().cast("int"),
        "sum": value_or_zero,
        "squares": value_or_zero * value_or_zero,
    }
