"""Sales data model: a sale is an order joined to its customer and product.

Bronze tables are unvalidated, so duplicate IDs cause join fan-out. Only ``denormalize_sales``
produces every combination. Jobs that aggregate or deduplicate use ``build_weighted_sales`` or
``get_latest_sales``, which collapse duplicate dimension rows before joining.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import utc_date
from smeltery.operators.dedup import greatest_per_key
from smeltery.operators.joins import skew_join
from smeltery.sources.datasets import column_names, load

SALE_SCHEMA = (
    "order_id bigint, customer_id bigint, customer_name string, city string, product_id bigint, "
    "product_name string, category string, price double, quantity int, order_date timestamp"
)
SALE_COLUMNS = column_names(SALE_SCHEMA)
DUPLICATE_PRECEDENCE = ("order_date", "quantity", "price")


class Bronze(NamedTuple):
    """The three unvalidated source tables used to build sales."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame

    @classmethod
    def by_name(
        cls, read_table: Callable[[str], DataFrame], prefix: str = ""
    ) -> Bronze:
        """Read each table as ``<prefix><name>``, for example ``by_name(spark.read.table, "bronze.")``."""
        return cls(*[read_table(prefix + name) for name in cls._fields])


def read_shop_tables(spark: SparkSession, data_dir: str) -> Bronze:
    """Read the shop's bronze tables from ``data_dir``."""
    return Bronze.by_name(partial(load, spark, data_dir), "shop_")


def join_dimensions(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join orders to both dimensions, splitting skewed join keys detected in ``like`` (``orders`` by default)."""
    skew_reference = orders if like is None else like
    with_customer = skew_join(
        orders, customers, ["customer_id"], how, like=skew_reference
    )
    return skew_join(with_customer, products, ["product_id"], how, like=skew_reference)


def denormalize_sales(bronze: Bronze) -> DataFrame:
    """Return one row for each matching combination of order, customer and product rows."""
    return join_dimensions(
        bronze.orders,
        bronze.customers.select(
            "customer_id", F.col("name").alias("customer_name"), "city"
        ),
        bronze.products.select(
            "product_id", F.col("name").alias("product_name"), "category", "price"
        ),
    ).select(*SALE_COLUMNS)


def build_weighted_sales(
    bronze: Bronze, of_customer: Sequence[str] = (), of_product: Sequence[str] = ()
) -> DataFrame:
    """Enrich orders with ``price`` and the requested dimension columns; each row represents ``weight`` sales."""
    customers = bronze.customers.groupBy("customer_id", *of_customer).agg(
        F.count("*").alias("_customers")
    )
    products = bronze.products.groupBy("product_id", "price", *of_product).agg(
        F.count("*").alias("_products")
    )
    sales = join_dimensions(bronze.orders, customers, products)
    return sales.withColumn("weight", F.col("_customers") * F.col("_products")).drop(
        "_customers", "_products"
    )


def get_latest_order_values(bronze: Bronze, among: Column | str = "true") -> DataFrame:
    """Return the IDs, date, quantity and price of each order's latest sale, breaking ties by highest quantity, then price.

    ``among`` filters on these columns before deduplication. All null order IDs are treated as one order.
    """
    customers = bronze.customers.select("customer_id").distinct()
    prices = bronze.products.groupBy("product_id").agg(F.max("price").alias("price"))
    sales = join_dimensions(bronze.orders, customers, prices).filter(among)
    order_values = sales.select(
        "order_id", "customer_id", "product_id", *DUPLICATE_PRECEDENCE
    )
    return greatest_per_key(order_values, ["order_id"], DUPLICATE_PRECEDENCE)


def get_latest_sales(bronze: Bronze, among: Column | str = "true") -> DataFrame:
    """Add dimension attributes to ``get_latest_order_values``. Deduplicating first avoids sorting string columns."""
    customers = greatest_per_key(
        bronze.customers.select("customer_id", "name", "city"), ["customer_id"]
    )
    products = greatest_per_key(
        bronze.products.select("product_id", "price", "name", "category"),
        ["product_id"],
    )
    return join_dimensions(
        get_latest_order_values(bronze, among),
        customers.withColumnRenamed("name", "customer_name"),
        products.withColumnRenamed("name", "product_name").drop("price"),
        like=bronze.orders,
    ).select(*SALE_COLUMNS)


def total_value() -> Column:
    """Return the sale value, ``quantity * price``; null if either is null."""
    return F.col("quantity") * F.col("price")


def weighted_value() -> Column:
    """Return the total value of the sales represented by a weighted row."""
    return total_value() * F.col("weight")


def aggregate_daily_revenue(sales: DataFrame, value: Column) -> DataFrame:
    """Sum ``value`` by UTC order ``date`` and add ``year`` and ``month`` columns."""
    daily_revenue = sales.groupBy(utc_date("order_date").alias("date")).agg(
        F.sum(value).alias("revenue")
    )
    return daily_revenue.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"), "revenue"
    )
