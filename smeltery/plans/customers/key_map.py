"""A persistent mapping from customer ids to dense surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import create_temp_folder, temporary_scratch
from smeltery.functions.times import at
from smeltery.operators.keys import new_dimension_members
from smeltery.plans.customers.staging import list_load_times
from smeltery.sources.datasets import load
from smeltery.sources.table import Table


def key_map_table(spark: SparkSession, target: str) -> Table:
    """Return the table that maps each customer id to its surrogate key and the load number that added it."""
    return Table(spark, target, "customer_id string, customer_sk bigint, round_no int")


@temporary_scratch()
def extend_key_map(customers: DataFrame, target: str, number: int) -> None:
    """Assign the next surrogate keys to new non-null ids in ascending order, and record the load ``number``."""
    key_map = key_map_table(customers.sparkSession, target)
    ids_df = customers.select("customer_id").dropna().distinct()
    key_map.append(
        new_dimension_members(
            ids_df, key_map.read(), ["customer_id"], "customer_sk"
        ).withColumn("round_no", F.lit(number))
    )


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key map, seeded from the stored dimension and extended with each profile load."""
    target = create_temp_folder(spark, "customer-keys")
    profiles_df = load(spark, data_dir, "customer_profiles")
    batches = [
        profiles_df.filter(F.col("loaded_at") == at(load_time))
        for load_time in list_load_times(profiles_df)
    ]
    for load_number, customers_df in enumerate(
        [load(spark, data_dir, "stored_dim_customer"), *batches]
    ):
        extend_key_map(customers_df, target, load_number)
    return key_map_table(spark, target).read()
