"""Job entry points for schedulers. They take sources, targets and a run time, and write tables.

Every command is safe to rerun after a failure. The docstrings are used as CLI help text.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from smeltery.catalog import discover_queries, get_docstring_summary
from smeltery.operators.layout import z_order
from smeltery.plans.admissions.fact_merge import AdmissionFacts
from smeltery.plans.admissions.feed import STARTING_VERSION, VERSIONS_PER_RUN
from smeltery.plans.admissions.star import AdmissionStar
from smeltery.plans.clickstream.silver import export_events
from smeltery.plans.customers import dimension_runs, erasure, snapshots, upkeep
from smeltery.plans.customers.inferred_members import InferredMembers
from smeltery.plans.sales.city_refresh import CitySales
from smeltery.plans.sales.header_loads import EvolvingBronze, load_inferred
from smeltery.plans.sales.ingest import SalesLayers
from smeltery.plans.sales.model import Bronze
from smeltery.plans.sales.named_layers import BRONZE, GOLD, SILVER, refresh_named_layers
from smeltery.plans.sales.quality import QualityLayers
from smeltery.plans.topic.publish import PARTITIONS, publish_events
from smeltery.sources.datasets import SCHEMAS
from smeltery.sources.landing import read_parquet
from smeltery.sources.named_tables import ExternalTableCatalog
from smeltery.sources.table import Table
from smeltery.streaming.customers import CustomerHistory
from smeltery.streaming.dedup import EventDeduplicator
from smeltery.streaming.ingest import CaptureIngest, TopicIngest
from smeltery.streaming.runner import catch_up
from smeltery.streaming.sales import SalesRouter
from smeltery.streaming.sessions import CartTracker, CheckoutMatcher, VisitCutter
from smeltery.streaming.totals import CategoryTrend, DepartmentTotals, PaymentWindows

MERGE_MODES = {
    "close-insert": dimension_runs.close_and_insert,
    "snapshot": partial(dimension_runs.close_and_insert, close_missing=True),
    "new-load": dimension_runs.merge_new_load,
    "single-merge": dimension_runs.single_merge,
    "first-write": partial(dimension_runs.single_merge, create_from_batch=True),
    "surrogate-keys": dimension_runs.merge_with_surrogate_keys,
}
STREAM_JOBS = {
    "topic-ingest": (TopicIngest, "topic_messages"),
    "event-dedup": (EventDeduplicator, "topic_messages"),
    "payment-windows": (PaymentWindows, "topic_messages"),
    "checkout-match": (CheckoutMatcher, "topic_messages"),
    "session-visits": (VisitCutter, "topic_messages"),
    "category-trend": (CategoryTrend, "clickstream_events"),
    "cart-timeouts": (CartTracker, "clickstream_events"),
    "customer-history": (CustomerHistory, "customer_profiles"),
    "department-totals": (DepartmentTotals, "patient_feed"),
}
MergeMode = Literal[*MERGE_MODES]
StreamJob = Literal[*STREAM_JOBS]


def sales_layers(
    spark: SparkSession, landing: str, root: str, incremental: bool = False
) -> None:
    """Load the orders, customers and products CSV folders into bronze, and publish daily revenue.

    A full run rebuilds bronze, silver and gold under ROOT. With --incremental only newly landed
    files are read, and the sales they complete are added to gold. Do not mix modes in one ROOT.
    """
    layers = SalesLayers(spark, root)
    if incremental:
        catch_up(spark, layers.incremental_refresh(landing))
    else:
        layers.refresh(landing)


def named_layers(
    spark: SparkSession,
    root: str,
    bronze: list[str] = BRONZE,
    silver: str = SILVER,
    gold: str = GOLD,
) -> None:
    """Rebuild the catalog tables SILVER and GOLD from the catalog's orders, customers and products.

    BRONZE lists those three tables in that order. The new files are written under ROOT.
    """
    refresh_named_layers(ExternalTableCatalog(spark, root), bronze, silver, gold)


def name_table(spark: SparkSession, source: DataFrame, name: str, root: str) -> None:
    """Register a copy of a table in the SQL catalog as NAME. The copy is written under ROOT."""
    ExternalTableCatalog(spark, root).replace(name, source)


def load_csv(spark: SparkSession, landing: str, root: str) -> None:
    """Overwrite a bronze table for each folder of CSV files, inferring the schema from the headers and values."""
    load_inferred(spark, landing, root)


def evolve_csv(
    spark: SparkSession, folder: str, target: str, columns: str, renames: list[str] = ()
) -> None:
    """Append a folder's new CSV files, matching columns by header. A header not in COLUMNS adds a string column.

    COLUMNS is a DDL schema such as "order_id bigint, quantity int". Each entry in RENAMES is OLD=NEW.
    """
    job = EvolvingBronze(
        spark, target, columns, dict(rename.split("=", 1) for rename in renames)
    )
    catch_up(spark, job.writer(folder))


def city_sales(
    spark: SparkSession, feed: str, orders: DataFrame, products: DataFrame, root: str
) -> None:
    """Update silver sales and revenue per city from the new versions of a FEED written by record-changes."""
    CitySales(spark, root).catch_up(
        snapshots.change_feed_table(spark, feed), orders, products
    )


def quality_layers(
    spark: SparkSession,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    root: str,
) -> None:
    """Rebuild silver_sales, gold_sales, fraud_orders and rule_metrics, applying the data quality rules.

    If a critical rule is violated, gold is left unchanged and the command fails.
    """
    QualityLayers(spark, root).refresh(Bronze(orders, customers, products))


def merge_customers(
    source: DataFrame, target: str, run_time: datetime, mode: MergeMode = "close-insert"
) -> None:
    """Merge silver customer records into an SCD Type 2 dimension, creating it if it does not exist.

    close-insert    close a changed customer's current version and insert the new one (the default)
    snapshot        like close-insert, but also close customers missing from the source
    new-load        treat the source as one load; reject records older than those already merged
    single-merge    only close a changed customer's version; the next run inserts the new one
    first-write     like single-merge, but initialize a missing dimension from the source
    surrogate-keys  for contact records: close and insert, with a surrogate key for every version

    A run is a no-op unless its run time is after the previous one. A target's mode cannot change,
    except between close-insert and snapshot or between single-merge and first-write.
    """
    MERGE_MODES[mode](source, target, run_time)


def repair_customers(source: DataFrame, target: str) -> None:
    """Rewrite a corrupted customer dimension with contiguous history. The source may be the target itself."""
    upkeep.repair_dimension(source, target)


def infer_customers(
    spark: SparkSession, landing: str, root: str, run_time: datetime
) -> None:
    """Load new customer and order files into a dimension and facts, inferring members for late-arriving customers."""
    catch_up(spark, InferredMembers(spark, root).writer(landing, run_time))


def erase_customers(spark: SparkSession, feed: str, root: str) -> None:
    """Erase customers marked as deleted in FEED from the feed and the snapshots, versions, rejects and facts in ROOT.

    Prints the obsolete folders that may still contain their data. Delete these to complete the erasure.
    """
    stores = erasure.customer_stores(spark, root).values()
    print(
        *erasure.erase_deleted(snapshots.change_feed_table(spark, feed), stores),
        sep="\n",
    )


def record_changes(source: DataFrame, target: str) -> None:
    """Append the differences between successive customer snapshots to a stored change feed."""
    snapshots.record_changes(source, target)


def load_star(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    run_time: datetime,
    starting_version: int = STARTING_VERSION,
) -> None:
    """Load each patient's latest admission from the change feed into both dimensions and the fact table."""
    AdmissionStar(spark, root).load(feed, starting_version, run_time)


def resume_star(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    starting_version: int = STARTING_VERSION,
    versions_per_run: int = VERSIONS_PER_RUN,
) -> None:
    """Resume loading the admission star schema after the last fully processed feed version."""
    AdmissionStar(spark, root).resume(feed, starting_version, versions_per_run)


def merge_admissions(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    versions_per_run: int = VERSIONS_PER_RUN,
) -> None:
    """Merge the feed's new inserts, updates and deletes into a fact table with one row per admission."""
    AdmissionFacts(spark, root).merge(feed, versions_per_run)


def publish(
    source: DataFrame, target: str, batch: int, partitions: int = PARTITIONS
) -> None:
    """Publish a numbered batch of shop events as JSON messages keyed by session."""
    publish_events(source, target, batch, partitions)


def export_clicks(source: DataFrame, target: str) -> None:
    """Overwrite a JSON Lines export with the given clickstream events, and print the output folder."""
    print(export_events(source, target))


def ingest_clicks(spark: SparkSession, folder: str, root: str) -> None:
    """Load a folder's new JSON Lines files into bronze, and quarantine malformed lines."""
    catch_up(spark, CaptureIngest(spark, root).writer(folder))


def stream(spark: SparkSession, job: StreamJob, folder: str, root: str) -> None:
    """Run a streaming job over the Parquet files that have arrived in a folder since its last run."""
    job_class, dataset = STREAM_JOBS[job]
    stream_df = read_parquet(spark.readStream, folder, SCHEMAS[dataset])
    catch_up(spark, job_class(spark, root).writer(stream_df))


def route_orders(
    spark: SparkSession,
    folder: str,
    customers: DataFrame,
    products: DataFrame,
    root: str,
) -> None:
    """Route the orders in a folder's new Parquet files to silver, fraud or quarantine, and update daily totals."""
    orders = read_parquet(spark.readStream, folder, SCHEMAS["shop_orders"])
    catch_up(spark, SalesRouter(spark, root).writer(orders, customers, products))


def optimize(spark: SparkSession, target: str, by: list[str]) -> None:
    """Compact a job's table into evenly sized files, Z-ordered by the given columns, and print its obsolete folders.

    Nothing is deleted. Do not run this while a job writes to the table.
    """
    table = Table(spark, target)
    table.rearrange(lambda df: z_order(df, by))
    print(*table.obsolete_folders(), sep="\n")


def list_queries() -> None:
    """Print the name and summary of every built-in query."""
    for name, function in discover_queries().items():
        print(f"{name:36}{get_docstring_summary(function)}")


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a built-in query on a folder of input tables, and show the result or write it to a new Parquet folder."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"there is no query {name}; list-queries shows them all")
    result = queries[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()


ALL_COMMANDS = (
    sales_layers,
    named_layers,
    name_table,
    load_csv,
    evolve_csv,
    city_sales,
    quality_layers,
    merge_customers,
    repair_customers,
    infer_customers,
    erase_customers,
    record_changes,
    load_star,
    resume_star,
    merge_admissions,
    publish,
    export_clicks,
    ingest_clicks,
    stream,
    route_orders,
    optimize,
    list_queries,
    query,
)
