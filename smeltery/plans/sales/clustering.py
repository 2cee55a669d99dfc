"""Cluster the orders table to enable file-level data skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.layout import cluster, file_number, stored_row_id, z_order
from smeltery.sources.datasets import load
from smeltery.sources.table import stored


def orders_cluster_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster orders by customer into 32 evenly sized files and read them back; a hot key spans multiple files."""
    clustered = cluster(
        load(spark, data_dir, "shop_orders"), ["customer_id"], 32, stored_row_id()
    )
    return stored(clustered, "orders").withColumn("file_no", file_number())


def orders_cluster_by_product_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the orders by product and order date into 64 evenly sized files and read them back."""
    clustered = z_order(
        load(spark, data_dir, "shop_orders"),
        ["product_id", "order_date"],
        64,
        stored_row_id(),
    )
    return stored(clustered, "orders").withColumn("file_no", file_number())
