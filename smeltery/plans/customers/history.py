"""Customer history backfills and point-in-time lookups."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import at
from smeltery.operators.dedup import greatest_per_key
from smeltery.operators.history import build_history
from smeltery.operators.joins import as_of_join
from smeltery.plans.customers.dimension_runs import CONTACT_SCD2_SPEC, PROFILE_SCD2_SPEC
from smeltery.plans.customers.staging import (
    CONTACT_DETAILS,
    PROFILE_DETAILS,
    contact_hash,
)
from smeltery.sources.datasets import load

NEW_YEAR_2025 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def deduplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Return the most recently loaded record for each customer and ``record_date``."""
    keys = ["customer_id", "record_date"]
    latest = greatest_per_key(
        contacts.dropna(subset=keys), keys, ["loaded_at", *CONTACT_DETAILS]
    )
    return latest.select(*keys, *CONTACT_DETAILS)


def build_contact_history(contacts: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions for each customer, dated by effective time rather than load time."""
    records = deduplicate_contacts(contacts).withColumnRenamed(
        "record_date", "effective_date"
    )
    return build_history(
        records.withColumn("row_hash", contact_hash()), CONTACT_SCD2_SPEC, "version_no"
    ).select(
        "customer_id",
        "version_no",
        *CONTACT_DETAILS,
        "row_hash",
        "effective_date",
        "end_date",
        "is_current",
    )


def get_as_of_and_current(dimension: DataFrame, as_of_time: datetime) -> DataFrame:
    """Return each customer's ``as_of`` and ``current`` rows, taking the latest when several versions qualify."""
    views = F.array(
        F.when(PROFILE_SCD2_SPEC.valid_at(at(as_of_time)), "as_of"),
        F.when(F.col("is_current"), "current"),
    )
    candidates = dimension.dropna(subset=["customer_id"]).select(
        F.explode(views).alias("view_name"),
        "customer_id",
        *PROFILE_DETAILS,
        "effective_from",
    )
    return greatest_per_key(
        candidates.dropna(subset=["view_name"]),
        ["view_name", "customer_id"],
        ["effective_from"],
    )


def customer_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full SCD Type 2 contact history in one run."""
    return build_contact_history(load(spark, data_dir, "customer_contacts"))


def dim_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's version as of the start of 2025, along with their current version."""
    return get_as_of_and_current(
        load(spark, data_dir, "stored_dim_customer"), NEW_YEAR_2025
    )


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the contact details that were valid when it was placed."""
    orders = load(spark, data_dir, "shop_orders").select(
        "order_id", "customer_id", "order_date"
    )
    contacts = deduplicate_contacts(load(spark, data_dir, "customer_contacts"))
    return as_of_join(orders, contacts, ["customer_id"], "order_date", "record_date")
