"""Stage silver customer records for a merge: keep the latest record per customer and add its change hash."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.hashing import caseless_hash, normalize_text, null_skipping_hash
from smeltery.functions.times import at, from_micros
from smeltery.operators.dedup import greatest_per_key
from smeltery.sources.datasets import load

PROFILE_DETAILS = ("customer_name", "email", "phone", "birthdate")
CONTACT_DETAILS = ("customer_name", "customer_email", "customer_phone")


def profile_hash() -> Column:
    """Return a case-insensitive hash of name, email and phone. Birthdate changes are not tracked."""
    return caseless_hash("customer_name", "email", "phone")


def tracked_contact_values() -> list[Column]:
    """Return the trimmed, lowercased name and email, and the raw phone number."""
    return [
        normalize_text("customer_name"),
        normalize_text("customer_email"),
        F.col("customer_phone"),
    ]


def contact_hash() -> Column:
    """Return the change hash for the contact dimension. Null values are skipped."""
    return null_skipping_hash(*tracked_contact_values())


def stage_profiles(profiles_df: DataFrame) -> DataFrame:
    """Return each customer's latest profile. A late-arriving record with an older date does not supersede it."""
    latest_df = greatest_per_key(
        profiles_df, ["customer_id"], ["regis_date", "loaded_at", *PROFILE_DETAILS]
    )
    return latest_df.withColumn("row_hash", profile_hash())


def stage_contacts(contacts_df: DataFrame) -> DataFrame:
    """Return each customer's latest contact record by effective date."""
    latest_df = greatest_per_key(
        contacts_df, ["customer_id"], ["record_date", "loaded_at", *CONTACT_DETAILS]
    )
    return latest_df.withColumn("row_hash", contact_hash())


def filter_loaded_by(df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the silver records loaded at or before ``as_of``."""
    return df.filter(F.col("loaded_at") <= at(as_of))


def list_load_times(df: DataFrame) -> list[datetime]:
    """Return the distinct load timestamps of a silver table, oldest first."""
    return sorted(
        from_micros(row[0])
        for row in df.select(F.unix_micros("loaded_at")).distinct().collect()
    )


def customer_staging_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest profile with its change hash. All null ids are treated as one customer."""
    return stage_profiles(load(spark, data_dir, "customer_profiles")).drop("loaded_at")
