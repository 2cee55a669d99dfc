"""Route a stream of orders using the data quality and fraud rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smeltery.files import create_temp_folder
from smeltery.functions.times import utc_date
from smeltery.operators.expectations import get_rejected_rows, passes_drop_rules
from smeltery.plans.sales.model import (
    SALE_SCHEMA,
    Bronze,
    denormalize_sales,
    read_shop_tables,
    total_value,
)
from smeltery.plans.sales.rules import FRAUD_CONDITION, SILVER_RULES
from smeltery.session import run_concurrently
from smeltery.sources.replay import file_row_index
from smeltery.sources.table import Table, add_to_totals
from smeltery.streaming.runner import cached, for_each_batch, replay


class SalesRouter:
    """Write valid sales to ``silver``, and also to ``fraud`` if suspicious. Invalid sales go to ``quarantine``.

    ``totals`` holds the row count and revenue per UTC day and route (clean, fraud or dropped).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.silver = Table(spark, f"{root}/silver_sales", SALE_SCHEMA)
        self.fraud = Table(spark, f"{root}/fraud_orders", SALE_SCHEMA)
        self.quarantine = Table(
            spark, f"{root}/rejected_sales", f"{SALE_SCHEMA}, failed_rules string"
        )
        self.totals = Table(
            spark,
            f"{root}/daily_routes",
            "date date, route string, sale_rows bigint, revenue double",
        )

    def writer(
        self, orders: DataFrame, customers: DataFrame, products: DataFrame
    ) -> DataStreamWriter:
        """Return a writer for the ``orders`` stream. ``customers`` and ``products`` are static DataFrames."""

        def route_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(denormalize_sales(Bronze(batch, customers, products))) as sales:
                self._write(sales, batch_id)

        return for_each_batch(orders, self.totals, route_batch)

    def _write(self, sales: DataFrame, batch_id: int) -> None:
        is_valid = passes_drop_rules(SILVER_RULES)
        route = (
            F.when(~is_valid, "dropped")
            .when(F.expr(FRAUD_CONDITION), "fraud")
            .otherwise("clean")
        )
        increments = sales.withColumns(
            {
                "date": utc_date("order_date"),
                "route": route,
                "sale_rows": F.lit(1),
                "revenue": total_value(),
            }
        )
        run_concurrently(
            self.spark,
            lambda: self.silver.append(sales.filter(is_valid), position=batch_id),
            lambda: self.fraud.append(
                sales.filter(is_valid).filter(FRAUD_CONDITION), position=batch_id
            ),
            lambda: self.quarantine.append(
                get_rejected_rows(sales, SILVER_RULES), position=batch_id
            ),
            lambda: add_to_totals(self.totals, increments, ["date", "route"], batch_id),
        )


def stream_sales_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all orders through the rules and return the sales count and revenue per day and route."""
    job = SalesRouter(spark, create_temp_folder(spark, "sales-routes"))
    shop = read_shop_tables(spark, data_dir)
    replay(
        shop.orders,
        file_row_index(),
        lambda orders: job.writer(orders, shop.customers, shop.products),
    )
    return job.totals.read()
