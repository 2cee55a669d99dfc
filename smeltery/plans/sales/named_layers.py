"""Build silver sales and gold daily revenue, reading from and writing to catalog tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import create_temp_folder
from smeltery.functions.times import at
from smeltery.operators.sizing import materialize
from smeltery.plans.sales.model import (
    Bronze,
    aggregate_daily_revenue,
    denormalize_sales,
    read_shop_tables,
    total_value,
)
from smeltery.sources.named_tables import ExternalTableCatalog

BRONZE = ("bronze.orders", "bronze.customers", "bronze.products")
SILVER = "silver.sales"
GOLD = "gold.daily_sales"
FIRST_LOAD_CUTOFF = datetime(2026, 1, 1)

_GOLD_SILVER_JOIN_SQL = f"""
SELECT gold.*, sale_rows
FROM {GOLD} AS gold
JOIN (
    SELECT date_from_unix_date(floor(unix_seconds(order_date) / 86400)) AS date, count(*) AS sale_rows
    FROM {SILVER} GROUP BY ALL
) AS silver ON gold.date <=> silver.date"""

# Catalog table names are shared across the application, so serialize access between threads.
_table_names_lock = Lock()


def refresh_named_layers(
    catalog: ExternalTableCatalog,
    bronze_tables: Sequence[str] = BRONZE,
    silver_table: str = SILVER,
    gold_table: str = GOLD,
) -> None:
    """Rebuild ``silver_table`` from the bronze orders, customers and products, then ``gold_table`` from silver."""
    read_table = catalog.spark.table
    catalog.replace(
        silver_table, denormalize_sales(Bronze(*map(read_table, bronze_tables)))
    )
    catalog.replace(
        gold_table, aggregate_daily_revenue(read_table(silver_table), total_value())
    )


def sales_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the gold catalog table with SQL after each of two refreshes: orders before 2026, then all orders."""
    catalog = ExternalTableCatalog(
        spark, create_temp_folder(spark, "named-layers"), publisher="smeltery trial"
    )
    bronze = read_shop_tables(spark, data_dir)
    before_cutoff = (F.col("order_date") < at(FIRST_LOAD_CUTOFF)).eqNullSafe(True)

    def refresh_and_snapshot(refresh_no: int) -> DataFrame:
        refresh_named_layers(catalog)
        return materialize(
            spark.sql(_GOLD_SILVER_JOIN_SQL).select(
                F.lit(refresh_no).alias("refresh_no"), "*"
            )
        )

    with _table_names_lock:
        for table_name, df in zip(
            BRONZE, bronze._replace(orders=bronze.orders.filter(before_cutoff))
        ):
            catalog.replace(table_name, df)
        first_snapshot = refresh_and_snapshot(1)
        catalog.append(BRONZE[0], bronze.orders.filter(~before_cutoff))
        return first_snapshot.union(refresh_and_snapshot(2))
