"""Sales layers with data quality rules: cleaned silver, validated gold, and quarantine tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import create_temp_folder
from smeltery.operators.dedup import KeyCounts, count_keys
from smeltery.operators.expectations import (
    Action,
    ExpectationFailed,
    RuleValidator,
    Rule,
    Unique,
    layer_metrics,
    get_rejected_rows,
    passes_drop_rules,
)
from smeltery.operators.sizing import materialize
from smeltery.plans.sales.model import (
    DUPLICATE_PRECEDENCE,
    SALE_SCHEMA,
    Bronze,
    denormalize_sales,
    get_latest_sales,
    get_latest_order_values,
    read_shop_tables,
    total_value,
)
from smeltery.plans.sales.rules import (
    FRAUD_CONDITION,
    GOLD_RULES,
    SILVER_RULES,
    VALID_REVENUE,
)
from smeltery.session import run_concurrently
from smeltery.sources.table import Table, stored

log = logging.getLogger(__name__)


class QualityLayers:
    """Manages the silver_sales, gold_sales, fraud_orders and rule_metrics tables under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        silver_rules: Sequence[Rule] = SILVER_RULES,
        gold_rules: Sequence[Rule] = GOLD_RULES,
        fraud_condition: str = FRAUD_CONDITION,
    ):
        self.spark = spark
        self.silver = Table(spark, f"{root}/silver_sales", SALE_SCHEMA)
        self.gold = Table(
            spark, f"{root}/gold_sales", f"{SALE_SCHEMA}, total_value double"
        )
        self.fraud = Table(spark, f"{root}/fraud_orders", SALE_SCHEMA)
        self.metrics = Table(spark, f"{root}/rule_metrics")
        self.rules = {"silver": silver_rules, "gold": gold_rules}
        self.fraud_condition = fraud_condition
        self.inspections: dict[str, RuleValidator] = {}

    def refresh(self, bronze: Bronze) -> None:
        """Rebuild all layers, or raise ``ExpectationFailed`` and leave the failing layer unchanged.

        Deduplication runs before validation, so an order whose latest record is invalid is dropped;
        ``get_validated_sales`` validates first instead. Metrics are recorded even if validation fails.
        """
        self.inspections.clear()
        try:
            self.publish_silver(get_latest_sales(bronze))
            run_concurrently(
                self.spark,
                self.copy_fraud,
                lambda: self.publish_gold(self.silver.read()),
            )
        except ExpectationFailed:
            self._record_metrics()
            raise
        self._record_metrics()

    def publish_silver(self, sales: DataFrame, counts: KeyCounts | None = None) -> None:
        """Overwrite silver with the sales that pass its drop rules, counting violations of all its rules."""
        self._publish("silver", self.silver, sales, counts)

    def publish_gold(self, sales: DataFrame) -> None:
        """Overwrite gold with the sales and their ``total_value``, unless any row violates a fail rule."""
        self._publish("gold", self.gold, sales.withColumn("total_value", total_value()))

    def copy_fraud(self) -> None:
        """Overwrite the fraud table with silver sales matching the fraud condition. They also remain in silver."""
        self.fraud.replace(self.silver.read().filter(self.fraud_condition))

    def _publish(
        self, layer: str, table: Table, df: DataFrame, counts: KeyCounts | None = None
    ) -> None:
        validator = self.inspections[layer] = RuleValidator(
            df, self.rules[layer], counts
        )
        validator.enforce_keys()
        table.replace(validator.rows, gate=validator.enforce)

    def _record_metrics(self) -> None:
        metric_dfs = [
            validator.metrics(layer) for layer, validator in self.inspections.items()
        ]
        self.metrics.replace(reduce(DataFrame.unionByName, metric_dfs))


def get_validated_sales(bronze: Bronze) -> DataFrame:
    """Return the latest valid sale per order, plus all valid sales with a null order id."""
    has_id = F.col("order_id").isNotNull()
    is_valid = passes_drop_rules(SILVER_RULES)
    sales_with_id = get_latest_sales(
        bronze._replace(orders=bronze.orders.filter(has_id)), among=is_valid
    )
    sales_without_id = denormalize_sales(
        bronze._replace(orders=bronze.orders.filter(~has_id))
    )
    return sales_with_id.unionByName(sales_without_id.filter(is_valid))


def sales_quality_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate all layers, then return gold: one valid sale per order, with its total value."""
    layers = QualityLayers(spark, create_temp_folder(spark, "quality-layers"))
    layers.refresh(read_shop_tables(spark, data_dir))
    return layers.gold.read()


def fraud_orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fraud table: copies of silver sales whose quantity or unit price exceeds a fraud threshold."""
    layers = QualityLayers(spark, create_temp_folder(spark, "fraud-orders"))
    layers.publish_silver(get_latest_sales(read_shop_tables(spark, data_dir)))
    layers.copy_fraud()
    return layers.fraud.read()


def gold_fail_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try publishing valid sales and then all sales to gold, and report the table state after each attempt."""
    layers = QualityLayers(
        spark, create_temp_folder(spark, "gold-gate"), gold_rules=[VALID_REVENUE]
    )
    sales = denormalize_sales(read_shop_tables(spark, data_dir))

    def attempt_load(attempt_no: int, batch_df: DataFrame) -> DataFrame:
        published = _try_publish(layers.publish_gold, batch_df)
        validator = layers.inspections["gold"]
        return layers.gold.read().agg(
            F.lit(attempt_no).alias("attempt"),
            F.lit(validator.checked_rows).cast("bigint").alias("offered_rows"),
            F.lit(validator.failed_rows[VALID_REVENUE])
            .cast("bigint")
            .alias("failed_rows"),
            F.lit(published).alias("published"),
            F.count("*").alias("table_rows"),
            F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("table_revenue"),
        )

    return attempt_load(1, sales.filter(passes_drop_rules(SILVER_RULES))).unionByName(
        attempt_load(2, sales)
    )


def unique_order_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the state of silver after loads that monitor, drop or fail on duplicate order ids."""
    root = create_temp_folder(spark, "unique-orders")
    sales = materialize(denormalize_sales(read_shop_tables(spark, data_dir)))
    attempts = Table(spark, f"{root}/attempts")
    silver = QualityLayers(spark, root).silver

    @cache
    def get_silver_stats(commit: int) -> tuple[KeyCounts, float]:
        """Return silver's key counts and revenue, cached per commit. A rejected load creates no commit."""
        silver_df = silver.read()
        # Count distinct ids separately to avoid shuffling a partial count and sum with each id.
        distinct_ids = silver_df.agg(F.count_distinct("order_id")).first()[0]
        row_count, revenue = silver_df.agg(
            F.count("*"), F.coalesce(F.sum(total_value()), F.lit(0.0))
        ).first()
        return KeyCounts(["order_id"], row_count, distinct_ids), revenue

    def attempt_load(
        attempt_no: int, action: Action, batch_df: DataFrame, counts: KeyCounts
    ) -> None:
        rule = Unique("unique_order", ["order_id"], action, prefer=DUPLICATE_PRECEDENCE)
        layers = QualityLayers(spark, root, silver_rules=[rule])
        published = _try_publish(
            partial(layers.publish_silver, counts=counts), batch_df
        )
        validator = layers.inspections["silver"]
        table_counts, revenue = get_silver_stats(silver.head().number)
        result_df = spark.range(1, numPartitions=1).select(
            F.lit(attempt_no).alias("attempt"),
            F.lit(action.value).alias("action"),
            F.lit(validator.checked_rows).cast("bigint").alias("checked_rows"),
            F.lit(validator.failed_rows[rule]).cast("bigint").alias("failed_rows"),
            F.lit(published).alias("published"),
            F.lit(table_counts.rows).cast("bigint").alias("table_rows"),
            F.lit(table_counts.distinct).cast("bigint").alias("table_ids"),
            F.lit(revenue).alias("table_revenue"),
        )
        attempts.append(result_df, position=attempt_no)

    sales_counts = count_keys(sales, ["order_id"])
    for attempt_no, action in enumerate(Action, 1):
        attempt_load(attempt_no, action, sales, sales_counts)
    silver_counts, _ = get_silver_stats(silver.head().number)
    attempt_load(4, Action.FAIL, silver.read(), silver_counts)
    return attempts.read()


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checked and failed rows for every silver and gold rule, without building either layer."""
    sales = get_latest_order_values(read_shop_tables(spark, data_dir)).withColumn(
        "total_value", total_value()
    )
    return stored(
        layer_metrics(sales, {"silver": SILVER_RULES, "gold": GOLD_RULES}),
        "rule_metrics",
    )


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every sale that violates a drop rule, listing its failed rules so it can be corrected."""
    sales = denormalize_sales(read_shop_tables(spark, data_dir))
    projected_sales = sales.select(
        "order_id", "customer_id", "product_id", "price", "quantity", "order_date"
    )
    return stored(get_rejected_rows(projected_sales, SILVER_RULES), "rejected_sales")


def silver_sales_validate_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver by validating before deduplicating, so an invalid duplicate cannot replace a valid record."""
    return stored(
        get_validated_sales(read_shop_tables(spark, data_dir)), "silver_sales"
    )


def _try_publish(publish: Callable[[DataFrame], None], batch_df: DataFrame) -> bool:
    try:
        publish(batch_df)
    except ExpectationFailed as exc:
        log.warning("the table keeps its rows: %s", exc)
        return False
    return True
