"""SCD Type 2 customer dimension built from a stream of records that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smeltery.files import create_temp_folder
from smeltery.functions.times import utc_midnight
from smeltery.operators.dedup import greatest_per_key
from smeltery.operators.history import build_history
from smeltery.operators.joins import skew_join
from smeltery.operators.sizing import materialize_if_needed
from smeltery.plans.customers.dimension_runs import PROFILE_SCD2_SPEC
from smeltery.plans.customers.staging import PROFILE_DETAILS, profile_hash
from smeltery.sources.datasets import SCHEMAS, load
from smeltery.sources.partitioned import PartitionedTable
from smeltery.streaming.runner import for_each_batch, replay

RECORD_KEY = ("customer_id", "regis_date")


class CustomerHistory:
    """Maintain the SCD2 ``dimension`` and its source ``records``, versioned by record date rather than arrival time.

    An unchanged record can become a new version when an earlier-dated record arrives late. All
    records are therefore retained, and each batch rebuilds the history of the affected customers only.
    Both tables are bucketed by customer id, so a batch reads only the buckets of its customers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.records, self.dimension = (
            PartitionedTable.by_key(
                spark, f"{root}/{name}", SCHEMAS[schema_name], "customer_id"
            )
            for name, schema_name in {
                "records": "customer_profiles",
                "dim_customer": "stored_dim_customer",
            }.items()
        )

    def writer(self, profiles: DataFrame) -> DataStreamWriter:
        """Return a writer for the ``profiles`` stream, dropping records with a null id or date."""
        return for_each_batch(
            profiles.dropna(subset=RECORD_KEY), self.records, self.merge
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a batch into ``records`` and rebuild the affected customers' versions from all their records."""
        buckets = self.records.partitions_of(batch)
        existing = self.records.read(buckets)
        combined = existing.union(batch.select(*existing.columns))
        latest = greatest_per_key(combined, RECORD_KEY, ["loaded_at", *PROFILE_DETAILS])
        self.records.replace_partitions(buckets, latest, position=batch_id)
        affected_ids = batch.select("customer_id").distinct()
        staged = skew_join(
            self.records.read(buckets), affected_ids, ["customer_id"], "left_semi"
        ).select(
            "customer_id",
            *PROFILE_DETAILS,
            profile_hash().alias("row_hash"),
            utc_midnight("regis_date").alias("effective_from"),
        )
        self.dimension.exchange(
            affected_ids,
            build_history(materialize_if_needed(staged), PROFILE_SCD2_SPEC),
            batch_id,
        )


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all profiles in load order and return the dimension, with late records applied by effective date."""
    job = CustomerHistory(spark, create_temp_folder(spark, "customer-history"))
    replay(
        load(spark, data_dir, "customer_profiles"),
        F.unix_seconds("loaded_at"),
        job.writer,
    )
    return job.dimension.read()
