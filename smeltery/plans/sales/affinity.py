"""Item-to-item product recommendations based on co-purchases.

A guest account buys nearly every product, so self-joining its basket would approach a cross join.
The few widest baskets are therefore excluded from the self-join, and each product records its
membership in them as a bitmask. For products that share no other buyer, similarity increases as
the buyer count decreases. Among products with the same bitmask, only those with the fewest buyers
can reach the top N through wide baskets alone, so only they become candidates. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import skew_join
from smeltery.operators.sizing import materialize
from smeltery.sources.datasets import load

WIDE_BASKETS = 6
WIDE_BASKET_THRESHOLD = 200

_PAIR_KEY = ["product_id", "other_product_id"]


def find_similar_products(
    orders_df: DataFrame, places: int = 5, wide_from: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the top ``places`` matches for each product, ranked by the Jaccard ``similarity`` of their buyer sets.

    Only products with a shared buyer qualify, and ties go to the lower id. ``wide_from`` affects performance only.
    """
    purchases_df = materialize(
        orders_df.filter(F.col("quantity") > 0)
        .select("customer_id", "product_id")
        .dropna()
        .distinct()
    )
    baskets_df = (
        purchases_df.groupBy("customer_id").count().filter(F.col("count") >= wide_from)
    )
    wide_basket_ids = [
        row.customer_id
        for row in baskets_df.orderBy(F.desc("count"), "customer_id").take(WIDE_BASKETS)
    ]
    basket_bit = F.coalesce(
        *[
            F.when(F.col("customer_id") == key, 1 << i)
            for i, key in enumerate(wide_basket_ids)
        ],
        F.lit(0),
    )
    products_df = materialize(
        purchases_df.groupBy("product_id").agg(
            F.count("*").alias("buyers"), F.sum(basket_bit).alias("bits")
        )
    )
    other_products_df = products_df.toDF(
        "other_product_id", "other_buyers", "other_bits"
    )

    narrow_df = purchases_df.filter(basket_bit == 0)
    co_purchases_df = skew_join(
        narrow_df, narrow_df.toDF("customer_id", "other_product_id"), ["customer_id"]
    )
    candidates_df = co_purchases_df.select(*_PAIR_KEY, F.lit(1).alias("buyer")).union(
        _get_wide_basket_candidates(products_df, other_products_df, places)
    )
    pairs_df = (
        candidates_df.filter("product_id != other_product_id")
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("buyer").alias("narrow"))
    )
    pairs_df = pairs_df.join(other_products_df, "other_product_id").join(
        products_df, "product_id"
    )
    shared_buyers = F.col("narrow") + F.bit_count(
        F.col("bits").bitwiseAND(F.col("other_bits"))
    )
    similarity = shared_buyers / (
        F.col("buyers") + F.col("other_buyers") - shared_buyers
    )
    rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy(
            F.desc("similarity"), "other_product_id"
        )
    )
    return (
        pairs_df.withColumns({"shared_buyers": shared_buyers, "similarity": similarity})
        .select(
            "product_id",
            rank.alias("place"),
            "other_product_id",
            "shared_buyers",
            "similarity",
        )
        .filter(F.col("place") <= places)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar products for each product, by buyer overlap."""
    return find_similar_products(load(spark, data_dir, "shop_orders"))


def _get_wide_basket_candidates(
    products_df: DataFrame, other_products_df: DataFrame, places: int
) -> DataFrame:
    """Pair each product with the least-bought products per overlapping bitmask, plus one to allow for a self-match."""
    rank = F.row_number().over(
        Window.partitionBy("other_bits").orderBy("other_buyers", "other_product_id")
    )
    least_bought_df = (
        other_products_df.filter("other_bits != 0")
        .withColumn("place", rank)
        .filter(F.col("place") <= places + 1)
    )
    exploded_df = least_bought_df.withColumn(
        "bits", F.explode(F.sequence(F.lit(1), F.lit(2**WIDE_BASKETS - 1)))
    )
    return products_df.join(
        F.broadcast(exploded_df.filter("(bits & other_bits) != 0")), "bits"
    ).select(*_PAIR_KEY, F.lit(0))
