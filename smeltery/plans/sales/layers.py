"""Build silver sales and gold daily revenue from raw bronze tables, without data cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.sales.model import (
    aggregate_daily_revenue,
    denormalize_sales,
    read_shop_tables,
    build_weighted_sales,
    weighted_value,
)
from smeltery.sources.table import stored


def silver_sales_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table by joining orders to customers and products, without validation or deduplication."""
    return stored(denormalize_sales(read_shop_tables(spark, data_dir)), "sales")


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of revenue per UTC day; orders with a null date are grouped into one row."""
    return stored(
        aggregate_daily_revenue(
            build_weighted_sales(read_shop_tables(spark, data_dir)), weighted_value()
        ),
        "daily_sales",
    )
