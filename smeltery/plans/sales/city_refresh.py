"""Incrementally refresh silver sales and gold revenue per city from the customer change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import create_temp_folder, temporary_scratch
from smeltery.operators.changefeed import is_addition
from smeltery.operators.sizing import materialize
from smeltery.plans.customers.snapshots import (
    change_feed_table,
    record_changes,
    list_table_versions,
)
from smeltery.plans.sales.model import (
    SALE_SCHEMA,
    Bronze,
    denormalize_sales,
    read_shop_tables,
    total_value,
)
from smeltery.session import run_concurrently
from smeltery.sources.datasets import load
from smeltery.sources.partitioned import PartitionedTable
from smeltery.sources.table import Table


class CitySales:
    """Maintain the ``silver`` and ``gold`` tables and the intermediate per-customer ``subtotals``.

    Affected cities are recomputed from their subtotals. Subtracting a removed customer's revenue
    would accumulate rounding errors and could not distinguish a null sum from zero.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        make_table = partial(PartitionedTable.by_key, spark)
        self.silver = make_table(f"{root}/sales", SALE_SCHEMA, "customer_id")
        self.subtotals, self.gold = (
            make_table(
                f"{root}/{name}",
                f"city string, sale_rows bigint, {column} bigint, revenue double",
                "city",
            )
            for name, column in {
                "customer_sales": "customer_id",
                "city_sales": "customers",
            }.items()
        )

    def catch_up(self, feed: Table, orders: DataFrame, products: DataFrame) -> None:
        """Apply, in order, each version of ``feed`` not yet applied to gold."""
        for version in sorted(map(int, feed.partitions())):
            self.refresh(feed, version, orders, products)

    @temporary_scratch()
    def refresh(
        self, feed: Table, version: int, orders: DataFrame, products: DataFrame
    ) -> None:
        """Replace the sales of customers changed in ``version``. Gold is written last."""
        if self.gold.reached(version):
            return
        changes = feed.read([version]).withColumnRenamed("id", "customer_id")
        sales = materialize(
            denormalize_sales(Bronze(orders, changes.filter(is_addition()), products))
        )
        subtotals = sales.groupBy("city", "customer_id").agg(
            F.count("*").alias("sale_rows"), F.sum(total_value()).alias("revenue")
        )
        buckets = self.subtotals.partitions_of(changes)
        run_concurrently(
            self.spark,
            lambda: self.silver.exchange(changes.select("customer_id"), sales, version),
            lambda: self.subtotals.exchange(
                changes.select("city", "customer_id"),
                subtotals,
                version,
                within=buckets,
            ),
        )
        cities = changes.select("city").distinct()
        affected_subtotals = self.subtotals.read(buckets).join(
            cities.toDF("changed"), F.expr("city <=> changed"), "left_semi"
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("sale_rows", "revenue")]
        self.gold.exchange(
            cities,
            affected_subtotals.groupBy("city").agg(
                *sum_exprs, F.count("*").alias("customers")
            ),
            version,
        )


def sales_refresh_from_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer change feed and return a snapshot of gold revenue per city after each version."""
    root = create_temp_folder(spark, "city-sales")
    customer_snapshots = load(spark, data_dir, "customer_snapshots")
    bronze = read_shop_tables(spark, data_dir)
    record_changes(customer_snapshots, f"{root}/feed")
    job = CitySales(spark, root)

    def snapshot_gold(version: int) -> DataFrame:
        return job.gold.read().select(
            F.lit(version).cast("bigint").alias("table_version"), "*"
        )

    gold_snapshots = snapshot_gold(0)
    for version in list_table_versions(customer_snapshots):
        job.refresh(
            change_feed_table(spark, f"{root}/feed"),
            version,
            bronze.orders,
            bronze.products,
        )
        gold_snapshots = gold_snapshots.union(snapshot_gold(version))
    return gold_snapshots
