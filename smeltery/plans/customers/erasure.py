"""Erase deleted customers' PII from every table. Rows and keys are preserved, so aggregates do not change."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery import files
from smeltery.functions.hashing import normalize_text
from smeltery.operators.changefeed import CHANGE_TYPE, DELETE, VERSION, last_entries
from smeltery.operators.joins import skew_join
from smeltery.operators.sizing import materialize
from smeltery.plans.customers.snapshots import change_feed_table, record_changes
from smeltery.session import run_concurrently
from smeltery.sources.datasets import SCHEMAS, column_names, load
from smeltery.sources.partitioned import PartitionedTable
from smeltery.sources.table import Table

STORE_SCHEMAS = {
    "snapshots": "customer_id bigint, table_version bigint, name string, city string",
    "versions": SCHEMAS["customer_contacts"],
    "rejects": SCHEMAS["rejected_contacts"],
    "facts": f"{SCHEMAS['shop_orders']}, name string, city string",
}
PII_COLUMNS = ("name", "city", "customer_name", "customer_email", "customer_phone")

_REPORT_ALIASES = {
    **{f"customer_{name}": name for name in ("name", "email", "phone")},
    **dict.fromkeys(("record_date", "order_date"), "dated_at"),
}
_REPORT_COLUMNS = column_names(
    "store, customer_id, table_version, order_id, product_id, quantity, dated_at, loaded_at, "
    "name, email, phone, city, erased"
)


def customer_stores(spark: SparkSession, root: str) -> dict[str, PartitionedTable]:
    """Return the tables containing PII, bucketed by customer ID to limit how much data an erasure rewrites."""
    return {
        name: PartitionedTable.by_key(
            spark, f"{root}/{name}", f"{schema}, erased boolean", "customer_id"
        )
        for name, schema in STORE_SCHEMAS.items()
    }


@files.temporary_scratch()
def erase_deleted(feed: Table, stores: Collection[PartitionedTable]) -> list[str]:
    """Erase PII for customers whose latest change in ``feed`` is a delete, including null-ID rows matched by email.

    Null-ID rows are erased first, while the emails can still be looked up. This makes the job
    restartable without retaining a list of erased addresses.

    Superseded files still contain the old values. Those written by this process are removed; the
    remaining folders are returned and must be deleted to complete the erasure.
    """
    spark = feed.spark
    latest_changes = last_entries(
        feed.read().select("id", CHANGE_TYPE, VERSION), ["id"]
    )
    deleted = materialize(
        latest_changes.filter(F.col(CHANGE_TYPE) == DELETE).select(
            F.col("id").alias("customer_id")
        )
    )
    email = F.nullif(normalize_text("customer_email"), F.lit(""))
    if contact_stores := [
        store for store in stores if "customer_email" in store.schema.names
    ]:
        contacts = reduce(
            DataFrame.union,
            [store.read(store.partitions_of(deleted)) for store in contact_stores],
        )
        emails = materialize(
            skew_join(contacts, deleted, ["customer_id"])
            .select(email.alias("email"))
            .distinct()
        )
        null_id = spark.range(1).select(F.lit(None).alias("customer_id"))
        null_id_email = F.when(F.col("customer_id").isNull(), email)
        run_concurrently(
            spark,
            *[
                partial(_erase, store, null_id, null_id_email, emails)
                for store in contact_stores
            ],
        )
    erase_by_id_tasks = [
        partial(_erase, store, deleted, F.col("customer_id"), deleted)
        for store in stores
    ]
    run_concurrently(spark, *erase_by_id_tasks, partial(_erase_feed, feed, deleted))
    obsolete_folders = [
        folder for table in (feed, *stores) for folder in table.obsolete_folders()
    ]
    return [
        folder
        for folder in obsolete_folders
        if not files.remove_if_owned(spark, folder)
    ]


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots, versions, rejects and order facts after erasing deleted customers' PII."""
    root = files.create_temp_folder(spark, "erasure")
    load_source = partial(load, spark, data_dir)
    initial_data = {
        "snapshots": load_source("customer_snapshots").withColumnRenamed(
            "id", "customer_id"
        ),
        "versions": load_source("customer_contacts"),
        "rejects": load_source("rejected_contacts"),
        "facts": skew_join(
            load_source("shop_orders"),
            load_source("shop_customers"),
            ["customer_id"],
            "left",
        ),
    }
    stores = customer_stores(spark, root)
    write_tasks = [
        partial(stores[name].replace, df.withColumn("erased", F.lit(False)))
        for name, df in initial_data.items()
    ]
    run_concurrently(
        spark,
        *write_tasks,
        partial(record_changes, load_source("customer_snapshots"), f"{root}/feed"),
    )
    erase_deleted(change_feed_table(spark, f"{root}/feed"), stores.values())
    store_dfs = [
        table.read().withColumn("store", F.lit(name)) for name, table in stores.items()
    ]
    report_dfs = [df.withColumnsRenamed(_REPORT_ALIASES) for df in store_dfs]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    ).select(*_REPORT_COLUMNS)


def _erase(
    store: PartitionedTable, ids: DataFrame, clue: Column, clues: DataFrame
) -> None:
    """Erase PII in the buckets of ``ids`` where the match key ``clue`` is in ``clues``, unless already erased."""
    pending = _flag_for_erasure(
        store.read(store.partitions_of(ids)).filter("NOT erased"), clue, clues
    ).filter("_erase")
    if buckets := store.partitions_of(pending):
        flagged = _flag_for_erasure(store.read(buckets), clue, clues).withColumn(
            "erased", F.expr("erased OR _erase")
        )
        store.replace_partitions(buckets, _nullify_pii(flagged))


def _erase_feed(feed: Table, deleted: DataFrame) -> None:
    pending = _flag_for_erasure(
        feed.read().dropna("all", subset=["name", "city"]), F.col("id"), deleted
    ).filter("_erase")
    if versions := [row[0] for row in pending.select(VERSION).distinct().collect()]:
        feed.replace_partitions(
            versions,
            _nullify_pii(_flag_for_erasure(feed.read(versions), F.col("id"), deleted)),
        )


def _flag_for_erasure(df: DataFrame, clue: Column, clues: DataFrame) -> DataFrame:
    erasure_keys = clues.toDF("_clue").withColumn("_erase", F.lit(True))
    return skew_join(
        df.withColumn("_clue", clue), erasure_keys, ["_clue"], "left"
    ).fillna(False, "_erase")


def _nullify_pii(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(~F.col("_erase"), F.col(name))
            for name in PII_COLUMNS
            if name in df.columns
        }
    )
