"""Identity resolution: find customer IDs that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.hashing import normalize_text
from smeltery.operators.components import connected_components, shared_value_edges
from smeltery.operators.joins import skew_join
from smeltery.sources.datasets import load


def build_identity_clusters(contacts: DataFrame) -> DataFrame:
    """Return each customer's ``cluster_id`` and ``cluster_size``, linking IDs that ever shared an email or phone."""
    valid_contacts = contacts.dropna(subset=["customer_id"])
    identifiers = (
        valid_contacts.select(
            "customer_id",
            normalize_text("customer_email").alias("email"),
            "customer_phone",
        )
        .unpivot("customer_id", ["email", "customer_phone"], "kind", "value")
        .filter(F.col("value") != "")
    )
    edges = shared_value_edges(identifiers, "customer_id", ["kind", "value"])
    members = connected_components(edges).toDF("customer_id", "cluster_id")
    sizes = members.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size"))
    clusters = skew_join(members, sizes, ["cluster_id"]).unionByName(
        sizes.withColumn("customer_id", F.col("cluster_id"))
    )
    return (
        valid_contacts.select("customer_id")
        .distinct()
        .join(clusters, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate customers, grouping directly or transitively linked IDs under the lowest ID."""
    return build_identity_clusters(load(spark, data_dir, "customer_contacts"))
