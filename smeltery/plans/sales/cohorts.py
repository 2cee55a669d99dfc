"""Cohort retention analysis, with customers grouped by the month of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.times import utc_month
from smeltery.operators.expectations import passes_drop_rules
from smeltery.operators.sizing import materialize
from smeltery.plans.sales.model import (
    get_latest_order_values,
    read_shop_tables,
    total_value,
)
from smeltery.plans.sales.rules import SILVER_RULES


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute each cohort's monthly retention and revenue from ``cohort_month`` through the last month of sales.

    Sales are pre-aggregated by customer and month, so even high-volume customers contribute few rows.
    """
    month = utc_month("order_date").alias("month")
    monthly_spend = sales.groupBy("customer_id", month).agg(
        F.sum(total_value()).alias("spent")
    )
    cohort_activity = materialize(
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("spent").alias("revenue"))
    )
    last_month = cohort_activity.agg(
        F.max(F.add_months("cohort_month", "months_since"))
    ).first()[0]
    cohort_age = F.months_between(F.lit(last_month), "cohort_month").cast("int")
    month_spine = cohort_activity.filter("months_since = 0").select(
        "cohort_month",
        F.explode(F.sequence(F.lit(0), cohort_age)).alias("months_since"),
        F.col("active_customers").alias("cohort_customers"),
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    filled_activity = month_spine.join(
        cohort_activity, ["cohort_month", "months_since"], "left"
    ).fillna(0)
    return filled_activity.select(
        *month_spine.columns,
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        "revenue",
        (cumulative_revenue / F.col("cohort_customers")).alias("lifetime_value"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, revenue and lifetime value for each monthly customer cohort from valid orders."""
    return compute_cohort_retention(
        get_latest_order_values(read_shop_tables(spark, data_dir)).filter(
            passes_drop_rules(SILVER_RULES)
        )
    )
