"""Detect collisions that hide changes in the existing row hash schemes, and provide an unambiguous alternative."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.hashing import unambiguous_hash
from smeltery.plans.admissions.feed import PATIENT_DETAILS, patient_hash
from smeltery.plans.customers.staging import (
    CONTACT_DETAILS,
    contact_hash,
    tracked_contact_values,
)
from smeltery.sources.datasets import load


def find_hash_collisions(
    df: DataFrame, hash_name: str, columns: Sequence[Column | str], row_hash: Column
) -> DataFrame:
    """Return hashes shared by multiple distinct values of ``columns``, with their variant and source row counts."""
    return (
        df.groupBy(row_hash.alias("row_hash"), *columns)
        .agg(F.count("*").alias("_rows"))
        .groupBy("row_hash")
        .agg(F.count("*").alias("variants"), F.sum("_rows").alias("source_rows"))
        .filter(F.col("variants") > 1)
        .select(F.lit(hash_name).alias("recipe"), "*")
    )


def row_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contact and patient hash collisions that would let a change go undetected."""
    contacts = load(spark, data_dir, "customer_contacts")
    patient_feed = load(spark, data_dir, "patient_feed")
    return find_hash_collisions(
        contacts, "contact", tracked_contact_values(), contact_hash()
    ).unionByName(
        find_hash_collisions(patient_feed, "patient", PATIENT_DETAILS, patient_hash())
    )


def row_hash_unambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash every contact record so that hashes match if and only if name, email and phone all match."""
    return load(spark, data_dir, "customer_contacts").select(
        "customer_id",
        "record_date",
        *CONTACT_DETAILS,
        unambiguous_hash(*CONTACT_DETAILS).alias("row_hash"),
    )
