"""Audits that identify where orders are duplicated or dropped between bronze and silver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.dedup import greatest_per_key, find_key_conflicts
from smeltery.operators.expectations import passes_drop_rules
from smeltery.operators.frequent import frequent_values
from smeltery.operators.profile import profile_columns
from smeltery.plans.sales.model import (
    DUPLICATE_PRECEDENCE,
    Bronze,
    join_dimensions,
    read_shop_tables,
)
from smeltery.plans.sales.rules import SILVER_RULES
from smeltery.sources.datasets import load

HOT_KEY_SHARE = 0.01


def find_unmatched_orders(bronze: Bronze) -> DataFrame:
    """Return orders whose customer or product is ``missing`` (null ID) or ``unknown`` (no dimension match)."""

    def match_status(dimension: str) -> Column:
        when_matched = F.when(F.col(f"{dimension}_rows").isNotNull(), "ok")
        return (
            when_matched.when(F.col(f"{dimension}_id").isNull(), "missing")
            .otherwise("unknown")
            .alias(f"{dimension}_status")
        )

    unmatched_orders = _with_match_counts(bronze).filter(
        F.col("customer_rows").isNull() | F.col("product_rows").isNull()
    )
    return unmatched_orders.select(
        *bronze.orders.columns, match_status("customer"), match_status("product")
    )


def reconcile(bronze: Bronze) -> DataFrame:
    """Return a single row reconciling bronze and silver row counts, without building the full sales join.

    bronze - unmatched + multiplied = joined, and joined - duplicate - dropped = silver.
    """
    sale_count = F.coalesce(F.col("customer_rows") * F.col("product_rows"), F.lit(0))
    orders_with_counts = _with_match_counts(bronze).select(
        *bronze.orders.columns, "price", sale_count.alias("sales")
    )
    deduplicated_orders = greatest_per_key(
        orders_with_counts.withColumn("matched", F.col("sales") > 0),
        ["order_id"],
        ["matched", *DUPLICATE_PRECEDENCE],
        order_rows=F.count("*"),
        matched_rows=F.count_if("matched"),
        sale_rows=F.sum("sales"),
    )
    bronze_count, matched_count, joined_count = (
        F.coalesce(F.sum(name), F.lit(0))
        for name in ("order_rows", "matched_rows", "sale_rows")
    )
    deduplicated_count = F.count_if("matched")
    silver_count = F.count_if(F.col("matched") & passes_drop_rules(SILVER_RULES))
    return deduplicated_orders.agg(
        bronze_count.alias("bronze_rows"),
        (bronze_count - matched_count).alias("unmatched_rows"),
        (joined_count - matched_count).alias("multiplied_rows"),
        joined_count.alias("joined_rows"),
        (joined_count - deduplicated_count).alias("duplicate_rows"),
        (deduplicated_count - silver_count).alias("dropped_rows"),
        silver_count.alias("silver_rows"),
    )


def orders_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders by ID, returning the latest full record and the original row count for each."""
    orders = load(spark, data_dir, "shop_orders")
    return greatest_per_key(
        orders, ["order_id"], ["order_date", "quantity"], copies=F.count("*")
    )


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order IDs, distinguishing exact duplicates from conflicting records."""
    return find_key_conflicts(load(spark, data_dir, "shop_orders"), ["order_id"])


def orders_without_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders silently dropped by the silver join, with the match status of each dimension."""
    return find_unmatched_orders(read_shop_tables(spark, data_dir))


def sales_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows added or removed at each step from bronze orders to validated silver."""
    return reconcile(read_shop_tables(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that account for at least 1% of orders and could cause join skew."""
    return frequent_values(
        load(spark, data_dir, "shop_orders"),
        ["customer_id", "product_id"],
        HOT_KEY_SHARE,
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column's nulls, padding, range and distinct values to help choose keys and quality rules."""
    profiles = [
        profile_columns(df).select(F.lit(table_name).alias("table_name"), "*")
        for table_name, df in read_shop_tables(spark, data_dir)._asdict().items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def _with_match_counts(bronze: Bronze) -> DataFrame:
    """Add dimension match counts (null if unmatched) and the maximum product price to each order row."""
    customers = bronze.customers.groupBy("customer_id").agg(
        F.count("*").alias("customer_rows")
    )
    products = bronze.products.groupBy("product_id").agg(
        F.count("*").alias("product_rows"), F.max("price").alias("price")
    )
    return join_dimensions(bronze.orders, customers, products, "left")
