"""Ingest the three CSV landing folders into bronze, silver and gold with full or incremental refreshes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smeltery.files import make_folder, create_temp_folder
from smeltery.functions.times import utc_date
from smeltery.operators.layout import id_range_filter, z_order
from smeltery.operators.sizing import materialize, materialize_if_needed
from smeltery.plans.sales.model import (
    Bronze,
    aggregate_daily_revenue,
    denormalize_sales,
    join_dimensions,
    total_value,
    weighted_value,
)
from smeltery.session import run_concurrently
from smeltery.sources.datasets import SCHEMAS, column_names, load
from smeltery.sources.landing import read_csv
from smeltery.sources.partitioned import PartitionedTable
from smeltery.sources.replay import replay_files
from smeltery.sources.table import Table, merge_totals
from smeltery.streaming.runner import cached, catch_up, for_each_batch

FOLDER_SCHEMAS = {folder: SCHEMAS[f"shop_{folder}"] for folder in Bronze._fields}
ORDER_VALUE_COLUMNS = ("customer_id", "product_id", "quantity", "order_date")
DAILY_SALES_SCHEMA = "date date, year int, month int, revenue double"


class SalesLayers:
    """Maintain the medallion tables built from a landing zone with orders, customers and products folders.

    Use either ``refresh`` or ``incremental_refresh`` for a given ``root``, not both.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.bronze = {
            folder: Table(
                spark,
                f"{root}/bronze/{folder}",
                f"file_name string, {schema}, malformed boolean",
            )
            for folder, schema in FOLDER_SCHEMAS.items()
        }
        self.silver = Table(spark, f"{root}/silver/sales")
        month_key = F.expr("coalesce(100 * year + month, 0)")
        self.gold = PartitionedTable(
            spark,
            f"{root}/gold/daily_sales",
            DAILY_SALES_SCHEMA,
            "_month",
            month_key,
            ["date"],
        )

    def load_bronze(self, landing_dir: str, folder: str) -> None:
        """Overwrite one bronze table with the contents of all files in its landing folder."""
        self.bronze[folder].replace(
            read_csv(self.spark.read, f"{landing_dir}/{folder}", FOLDER_SCHEMAS[folder])
        )

    def refresh(self, landing_dir: str) -> None:
        """Fully rebuild each layer from its upstream layer."""
        self._require_mode(incremental=False)
        run_concurrently(
            self.spark,
            *[
                partial(self.load_bronze, landing_dir, folder)
                for folder in FOLDER_SCHEMAS
            ],
        )
        self.silver.replace(
            denormalize_sales(Bronze.by_name(lambda folder: self.bronze[folder].read()))
        )
        self.gold.replace(aggregate_daily_revenue(self.silver.read(), total_value()))

    def incremental_refresh(self, landing_dir: str) -> DataStreamWriter:
        """Return a stream writer that appends new files to bronze and merges the resulting revenue into gold."""
        self._require_mode(incremental=True)
        return for_each_batch(
            read_landing_stream(self.spark, landing_dir, FOLDER_SCHEMAS),
            self.gold,
            self._take_in,
        )

    def _require_mode(self, incremental: bool) -> None:
        """Reject mixed refresh modes: the stream does not track files from a full refresh and would recount them."""
        for table in self.bronze.values():
            if table.exists() and table.reached(0) != incremental:
                raise ValueError(
                    f"{table.path} is kept by {'full' if incremental else 'incremental'} refreshes"
                )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_to_bronze(folder: str) -> None:
            df = batch_df.filter(F.col("folder") == folder)
            # Cluster orders so that lookups for late-arriving customers or products can skip most files.
            clustered = (
                z_order(df, ["product_id", "customer_id"]) if folder == "orders" else df
            )
            self.bronze[folder].append(clustered, position=batch_id)

        with cached(batch_df):
            run_concurrently(
                self.spark,
                *[partial(append_to_bronze, folder) for folder in FOLDER_SCHEMAS],
            )
        existing = Bronze.by_name(lambda folder: self.bronze[folder].kept_at(batch_id))
        new = Bronze.by_name(lambda folder: self.bronze[folder].added_at(batch_id))
        revenue_delta = materialize(
            aggregate_daily_revenue(
                compute_incremental_sales(existing, new), weighted_value()
            )
        )
        affected_months = self.gold.partitions_of(revenue_delta)
        totals = merge_totals(
            self.gold.read(affected_months), revenue_delta, ["date", "year", "month"]
        )
        self.gold.replace_partitions(affected_months, totals, position=batch_id)


def read_landing_stream(
    spark: SparkSession, landing_dir: str, folders: Iterable[str]
) -> DataFrame:
    """Read ``folders`` (keys of ``FOLDER_SCHEMAS``) as one stream, tagging each row with its source ``folder``."""
    streams = [
        read_csv(
            spark.readStream, f"{landing_dir}/{folder}", FOLDER_SCHEMAS[folder]
        ).withColumn("folder", F.lit(folder))
        for folder in folders
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )


def compute_incremental_sales(existing: Bronze, new: Bronze) -> DataFrame:
    """Return the sales added by appending ``new`` to ``existing``; each row represents ``weight`` sales.

    An order is counted as soon as its late-arriving customer or product is loaded. Existing order
    files are scanned only if they may contain a new dimension ID, so none are read when there are no new IDs.
    Matching orders are joined to the full dimensions, and previously counted sales are subtracted.
    """

    def union_with_flag(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return existing_df.withColumn("is_old", F.lit(1)).unionByName(
            new_df.withColumn("is_old", F.lit(0))
        )

    def flag_new_ids(df: DataFrame, dimension: str) -> DataFrame:
        return (
            df.select(f"{dimension}_id")
            .distinct()
            .withColumn(f"new_{dimension}", F.lit(True))
        )

    def count_by_key(df: DataFrame, dimension: str, *columns: str) -> DataFrame:
        grouped = df.groupBy(f"{dimension}_id", *columns)
        return grouped.agg(
            F.count("*").alias(f"{dimension}s"),
            F.sum("is_old").alias(f"old_{dimension}s"),
        )

    in_id_range = id_range_filter(
        new.customers.select("customer_id")
    ) | id_range_filter(new.products.select("product_id"))
    candidate_orders = existing.orders.filter(in_id_range)
    flagged_orders = join_dimensions(
        candidate_orders,
        flag_new_ids(new.customers, "customer"),
        flag_new_ids(new.products, "product"),
        "left",
    )
    affected_orders = flagged_orders.filter("new_customer OR new_product").select(
        *ORDER_VALUE_COLUMNS
    )
    sales = join_dimensions(
        union_with_flag(
            materialize_if_needed(affected_orders),
            new.orders.select(*ORDER_VALUE_COLUMNS),
        ),
        count_by_key(union_with_flag(existing.customers, new.customers), "customer"),
        count_by_key(
            union_with_flag(existing.products, new.products), "product", "price"
        ),
    )
    weight = F.expr("customers * products - is_old * old_customers * old_products")
    return sales.withColumn("weight", weight).filter(F.col("weight") > 0)


def land_archive(
    lines: DataFrame, landing_dir: str, delivery_id: Column
) -> Iterator[int]:
    """Replay archived CSV files into a landing zone, one batch per ``delivery_id``."""
    for folder in FOLDER_SCHEMAS:
        make_folder(lines.sparkSession, f"{landing_dir}/{folder}")
    headers = [
        F.when(F.col("folder") == folder, ",".join(column_names(schema)))
        for folder, schema in FOLDER_SCHEMAS.items()
    ]
    return replay_files(
        lines.withColumn("delivery", delivery_id), landing_dir, F.coalesce(*headers)
    )


def sales_layers_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three CSV folders into bronze, join them into silver, and return gold revenue per day."""
    root = create_temp_folder(spark, "sales-layers")
    layers = SalesLayers(spark, root)
    for _ in land_archive(
        load(spark, data_dir, "landing_lines"), f"{root}/landing", F.lit(0)
    ):
        layers.refresh(f"{root}/landing")
    return layers.gold.read()


def bronze_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the order files into a typed row with its source file name and a ``malformed`` flag."""
    root = create_temp_folder(spark, "bronze-orders")
    layers = SalesLayers(spark, root)
    lines = load(spark, data_dir, "landing_lines").filter(F.col("folder") == "orders")
    for _ in land_archive(lines, f"{root}/landing", F.lit(0)):
        layers.load_bronze(f"{root}/landing", "orders")
    return layers.bronze["orders"].read()


def daily_sales_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files one quarter at a time and return a snapshot of gold daily revenue after each refresh."""
    root = create_temp_folder(spark, "incremental-sales")
    layers = SalesLayers(spark, root)
    lines = load(spark, data_dir, "landing_lines")
    quarter = F.year(utc_date("landed_at")) * 10 + F.quarter(utc_date("landed_at"))
    last_arrival_by_quarter = dict(
        lines.groupBy(quarter).agg(F.unix_micros(F.max("landed_at"))).collect()
    )

    def snapshot_gold(epoch_micros: int) -> DataFrame:
        return layers.gold.read().select(
            F.timestamp_micros(F.lit(epoch_micros)).alias("refreshed_at"),
            "date",
            "revenue",
        )

    delivery_ids = land_archive(lines, f"{root}/landing", quarter)
    writer = layers.incremental_refresh(f"{root}/landing")
    gold_snapshots = snapshot_gold(0)
    for delivery_id in delivery_ids:
        catch_up(spark, writer)
        gold_snapshots = gold_snapshots.unionByName(
            snapshot_gold(last_arrival_by_quarter[delivery_id])
        )
    return gold_snapshots
