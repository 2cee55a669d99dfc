"""Customer dimension maintenance: integrity audits, history repair and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import create_temp_folder, temporary_scratch
from smeltery.operators.history import audit_history, repair_history
from smeltery.operators.layout import cluster, file_number, stored_row_id
from smeltery.plans.customers.dimension_runs import PROFILE_SCD2_SPEC, profile_dimension
from smeltery.sources.datasets import SCHEMAS, load
from smeltery.sources.table import Table, append_new_rows, stored


@temporary_scratch()
def repair_dimension(damaged: DataFrame, target: str) -> None:
    """Idempotently quarantine null-key rows in ``_null_keys``, then overwrite ``target`` with the repaired history."""
    spark = damaged.sparkSession
    quarantine_table = Table(
        spark, f"{target}/_null_keys", SCHEMAS["stored_dim_customer"]
    )
    append_new_rows(quarantine_table, damaged.filter(F.col("customer_id").isNull()))
    profile_dimension(spark, target).replace(repair_history(damaged, PROFILE_SCD2_SPEC))


def dim_customer_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each customer for missing or duplicate current rows, wrong flags, gaps, overlaps and redundant versions."""
    return audit_history(
        load(spark, data_dir, "stored_dim_customer"), PROFILE_SCD2_SPEC
    )


def dim_customer_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored dimension as contiguous history with one current row per customer."""
    target = create_temp_folder(spark, "dim-customer")
    repair_dimension(load(spark, data_dir, "stored_dim_customer"), target)
    return profile_dimension(spark, target).read()


def dim_customer_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the dimension into 16 evenly sized files for data skipping on id or current flag, and read it back.

    The flag has only two values, so sorting by it first at most doubles the cost of an id lookup.
    """
    dimension_df = load(spark, data_dir, "stored_dim_customer")
    clustered_df = cluster(
        dimension_df, ["is_current", "customer_id"], 16, stored_row_id()
    )
    return stored(clustered_df, "dim_customer").withColumn("file_no", file_number())
