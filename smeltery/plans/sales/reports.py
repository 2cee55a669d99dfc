"""Gold-layer sales reports."""

from __future__ import annotations

from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.sketches import shard_id
from smeltery.functions.times import utc_date, utc_month
from smeltery.operators.expectations import passes_drop_rules
from smeltery.plans.sales.model import (
    Bronze,
    denormalize_sales,
    get_latest_order_values,
    read_shop_tables,
    total_value,
    build_weighted_sales,
    weighted_value,
)
from smeltery.plans.sales.rules import (
    FRAUD_CONDITION,
    SILVER_RULES,
    HIGH_QUANTITY_MONITOR,
    HIGH_VALUE_MONITOR,
)

QUANTILES_PER_MILLE = (500, 900, 990, 999)
# A KLL sketch of this size has a rank error of at most about 1 in 10,000.
QUANTILE_SKETCH_SIZE = 2**15


def build_revenue_rollup(bronze: Bronze) -> DataFrame:
    """Roll up sales, distinct customers, units and revenue at each ``depth`` of year, month, category and city.

    A distinct count inside a rollup would shuffle every customer once per depth. Instead, each
    customer's aggregates are sorted by the rollup levels, and only their first row in each group
    is counted. The distinct count becomes a plain sum, so the rollup only processes pre-aggregated totals.
    """
    levels = ["year", "month", "category", "city"]
    measures = ["sale_rows", "units", "revenue"]
    date = utc_date("order_date")
    per_customer = (
        build_weighted_sales(bronze, of_customer=["city"], of_product=["category"])
        .withColumns({"year": F.year(date), "month": F.month(date)})
        .groupBy(*levels, "customer_id")
        .agg(
            F.sum("weight").alias("sale_rows"),
            F.sum(F.col("quantity") * F.col("weight")).alias("units"),
            F.sum(weighted_value()).alias("revenue"),
        )
        .withColumn(
            "previous",
            F.lag(F.struct(*levels)).over(
                Window.partitionBy("customer_id").orderBy(*levels)
            ),
        )
    )
    changes = [
        F.col("previous").isNull(),
        *[~F.col(level).eqNullSafe(F.col("previous")[level]) for level in levels],
    ]
    first_row_flags = {
        f"first_at_{depth}": changed
        for depth, changed in enumerate(accumulate(changes, or_))
    }
    leaf_totals = per_customer.groupBy(*levels).agg(
        *[F.sum(name).alias(name) for name in measures],
        *[
            F.count_if(condition).alias(name)
            for name, condition in first_row_flags.items()
        ],
    )
    totals = leaf_totals.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        *[F.sum(name).alias(name) for name in [*measures, *first_row_flags]],
    )
    customer_count = F.get(F.array(*first_row_flags), "depth").alias("customers")
    return totals.select(
        "depth", *levels, "sale_rows", customer_count, "units", "revenue"
    )


def get_best_sellers(bronze: Bronze, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by units sold per month and category; ties go to the lower product id."""
    valid_orders = bronze.orders.filter(
        F.col("order_date").isNotNull() & (F.col("quantity") > 0)
    )
    rank_window = Window.partitionBy("month", "category").orderBy(
        F.desc("units"), "product_id"
    )
    return (
        build_weighted_sales(
            bronze._replace(orders=valid_orders), of_product=["category"]
        )
        .groupBy(utc_month("order_date").alias("month"), "category", "product_id")
        .agg(
            F.sum(F.col("quantity") * F.col("weight")).alias("units"),
            F.sum(weighted_value()).alias("revenue"),
        )
        .select(
            "month",
            "category",
            F.row_number().over(rank_window).alias("place"),
            "product_id",
            "units",
            "revenue",
        )
        .filter(F.col("place") <= top_n)
    )


def summarize_flagged_customers(silver: DataFrame) -> DataFrame:
    """Return the counts, value and latest time of flagged orders for each customer flagged by a gold monitor."""
    is_high_value = ~HIGH_VALUE_MONITOR.holds()
    is_high_quantity = ~HIGH_QUANTITY_MONITOR.holds()
    is_flagged = is_high_value | is_high_quantity
    return (
        silver.withColumn("total_value", total_value())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_high_value).alias("high_value_orders"),
            F.count_if(is_high_quantity).alias("high_quantity_orders"),
            F.count_if(F.expr(FRAUD_CONDITION)).alias("fraud_orders"),
            F.sum(F.when(is_flagged, F.col("total_value"))).alias("flagged_value"),
            F.max(F.when(is_flagged, F.col("order_date"))).alias("last_flagged_at"),
        )
        .filter(F.col("high_value_orders") + F.col("high_quantity_orders") > 0)
    )


def estimate_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the sale value per category at each quantile in ``QUANTILES_PER_MILLE``."""
    ranks = F.lit([per_mille / 1000 for per_mille in QUANTILES_PER_MILLE])
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE), ranks
    )
    return (
        sales.filter((F.col("price") > 0) & (F.col("quantity") > 0))
        .groupBy("category", shard_id())
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_double(total_value(), QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("category")
        .agg(
            F.sum("rows").alias("sale_rows"),
            F.map_from_arrays(F.lit(list(QUANTILES_PER_MILLE)), quantiles).alias(
                "values"
            ),
        )
        .select(
            "category",
            "sale_rows",
            F.explode("values").alias("per_mille", "order_value"),
        )
        .select("category", "per_mille", "sale_rows", "order_value")
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by year, month, category and city, with subtotals and a grand total."""
    return build_revenue_rollup(read_shop_tables(spark, data_dir))


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold for each month and category."""
    return get_best_sellers(read_shop_tables(spark, data_dir))


def suspicious_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers whose valid orders trigger the fraud monitors, for analyst review."""
    return summarize_flagged_customers(
        get_latest_order_values(read_shop_tables(spark, data_dir)).filter(
            passes_drop_rules(SILVER_RULES)
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale value per category, for setting fraud thresholds."""
    return estimate_value_quantiles(
        denormalize_sales(read_shop_tables(spark, data_dir))
    )
