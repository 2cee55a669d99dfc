"""An order fact table with foreign keys to the SCD Type 2 customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.joins import as_of_join
from smeltery.operators.keys import assign_surrogate_keys
from smeltery.operators.scd import Scd2Spec
from smeltery.plans.customers.dimension_runs import CONTACT_SCD2_SPEC
from smeltery.plans.customers.history import build_contact_history
from smeltery.sources.datasets import load
from smeltery.sources.table import stored

UNKNOWN_MEMBER = 0


def with_version_key(
    facts_df: DataFrame, time_col: str, dimension_df: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Add the surrogate key of the version valid at each fact's ``time_col``, or ``UNKNOWN_MEMBER`` if none matches.

    Joining to the current version instead would attribute historical orders to the customer's current attributes.
    """
    versions_df = dimension_df.select(
        spec.key, spec.valid_from, spec.valid_to, spec.surrogate_key
    )
    joined_df = as_of_join(facts_df, versions_df, [spec.key], time_col, spec.valid_from)
    surrogate_key = F.when(
        spec.valid_at(F.col(time_col)), F.col(spec.surrogate_key)
    ).otherwise(UNKNOWN_MEMBER)
    return joined_df.select(*facts_df.columns, surrogate_key.alias(spec.surrogate_key))


def fact_order_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the surrogate key of the customer version valid at order time, or 0 if there is none."""
    history_df = build_contact_history(load(spark, data_dir, "customer_contacts"))
    dimension_df = stored(
        assign_surrogate_keys(history_df, ["customer_id", "version_no"], "customer_sk"),
        "dim_customer",
    )
    facts_df = with_version_key(
        load(spark, data_dir, "shop_orders"),
        "order_date",
        dimension_df,
        CONTACT_SCD2_SPEC,
    )
    return stored(facts_df, "fact_order")
