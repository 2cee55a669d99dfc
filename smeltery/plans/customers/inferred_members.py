"""A customer dimension with inferred members for late-arriving customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smeltery.files import create_temp_folder
from smeltery.functions.times import at, from_micros
from smeltery.operators.joins import skew_join
from smeltery.operators.keys import assign_surrogate_keys
from smeltery.operators.sizing import materialize
from smeltery.plans.sales.ingest import land_archive, read_landing_stream
from smeltery.sources.datasets import SCHEMAS, load
from smeltery.sources.partitioned import PartitionedTable
from smeltery.sources.table import Table
from smeltery.streaming.runner import catch_up, for_each_batch

DIM_CUSTOMER_SCHEMA = (
    "customer_sk bigint, customer_id bigint, name string, city string, "
    "is_inferred boolean, created_at timestamp, filled_at timestamp"
)


class InferredMembers:
    """Maintain an SCD Type 1 customer ``dimension`` and its order ``facts``.

    An order for an unknown customer immediately inserts an inferred member, so every fact has a surrogate key.
    The first customer record populates that member and preserves its key, so facts never need updating.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dimension = PartitionedTable.by_key(
            spark, f"{root}/dim_customer", DIM_CUSTOMER_SCHEMA, "customer_id"
        )
        self.facts = Table(
            spark,
            f"{root}/fact_order",
            f"{SCHEMAS['shop_orders']}, customer_sk bigint, early boolean",
        )

    def writer(self, landing_dir: str, run_time: datetime) -> DataStreamWriter:
        """Return a stream writer that ingests new customers, then orders. Rows with a null customer id are skipped."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            landed_df = materialize(batch_df)
            buckets = self.dimension.partitions_of(landed_df)
            changes_df = self._changes(
                landed_df, self.dimension.read(buckets), run_time
            )
            self.dimension.exchange(
                changes_df.select("customer_id"), self._keyed(changes_df), batch_id
            )
            keys_df = self.dimension.read(buckets).selectExpr(
                "customer_id", "customer_sk", "is_inferred AS early"
            )
            self.facts.append(
                skew_join(
                    landed_df.filter("folder = 'orders'"), keys_df, ["customer_id"]
                ),
                position=batch_id,
            )

        stream_df = read_landing_stream(
            self.spark, landing_dir, ["customers", "orders"]
        ).dropna(subset="customer_id")
        return for_each_batch(
            stream_df.drop("file_name", "malformed"), self.facts, process_batch
        )

    def _changes(
        self, landed_df: DataFrame, existing_df: DataFrame, run_time: datetime
    ) -> DataFrame:
        record = F.col("line")
        incoming_df = landed_df.groupBy("customer_id").agg(
            F.expr("max(if(folder = 'customers', (name, city), NULL)) AS line")
        )
        filled_at = F.coalesce("filled_at", F.when(record.isNotNull(), at(run_time)))
        changed_df = incoming_df.join(existing_df, "customer_id", "left").filter(
            record.isNotNull() | F.col("customer_sk").isNull()
        )
        return materialize(
            changed_df.select(
                "customer_sk",
                "customer_id",
                "line.*",
                filled_at.isNull().alias("is_inferred"),
                F.coalesce("created_at", at(run_time)).alias("created_at"),
                filled_at.alias("filled_at"),
            )
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        new_members_df = df.filter("customer_sk IS NULL").drop("customer_sk")
        keyed_df = assign_surrogate_keys(
            new_members_df, ["customer_id"], "customer_sk", self.dimension.read()
        )
        return df.dropna(subset="customer_sk").unionByName(keyed_df)


def dim_customer_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing batch and return the dimension with total and early-arriving order counts per customer."""
    root = create_temp_folder(spark, "inferred-members")
    job = InferredMembers(spark, root)
    for micros in land_archive(
        load(spark, data_dir, "landing_lines"),
        f"{root}/landing",
        F.unix_micros("landed_at"),
    ):
        catch_up(spark, job.writer(f"{root}/landing", from_micros(micros)))
    count_exprs = F.count("*").alias("order_rows"), F.count_if("early").alias(
        "early_orders"
    )
    order_counts_df = job.facts.read().groupBy("customer_sk").agg(*count_exprs)
    return job.dimension.read().join(order_counts_df, "customer_sk", "left").fillna(0)
