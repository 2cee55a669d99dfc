"""Tests for the sales jobs: auxiliary tables, reruns, crash recovery and statistical estimates."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from smeltery.operators.expectations import ExpectationFailed
from smeltery.plans.sales.anomalies import order_anomaly_scores, score_orders
from smeltery.plans.sales.audits import (
    approx_hot_keys,
    bronze_column_profile,
    reconcile,
)
from smeltery.plans.sales.forecast import weekday_trend_forecast
from smeltery.plans.sales.ingest import SalesLayers
from smeltery.plans.sales.model import (
    Bronze,
    aggregate_daily_revenue,
    denormalize_sales,
    read_shop_tables,
    build_weighted_sales,
    weighted_value,
)
from smeltery.plans.sales.quality import (
    QualityLayers,
    unique_order_rule,
    get_validated_sales,
)
from smeltery.plans.sales.reports import (
    QUANTILES_PER_MILLE,
    approx_order_value_quantiles,
)
from smeltery.plans.sales.sql import SALES_QUALITY_LAYERS, UNIQUE_ORDER_RULE
from smeltery.sources.datasets import SCHEMAS, load
from smeltery.streaming.runner import catch_up
from tests.support import (
    assert_rows,
    assert_same_table,
    by_key,
    crash_before_commit,
    frame,
    get_physical_plan,
    records,
    rows,
    count_rows_read,
    run_sql,
    write_tables,
)

MONDAY, TUESDAY = "2026-01-05", "2026-01-06"


@pytest.fixture
def bronze(spark):
    data = {
        "orders": [
            *[(1, 1, 1, 2, MONDAY)] * 2,
            *[(2, 1, 1, 1, MONDAY), (2, 1, 1, 0, TUESDAY)],
            (3, 1, 1, 100, MONDAY),
            (4, 1, 1, 101, MONDAY),
            (5, 1, 2, 1, MONDAY),
            (6, 404, 1, 1, MONDAY),
            (7, 1, 1, -1, None),
            *[(None, 1, 1, 1, MONDAY)] * 2,
        ],
        "customers": [(1, "Ana", "Faro"), (1, "Ana", "Porto"), (None, "Nobody", None)],
        "products": [(1, "Pen", "home", 5.0), (2, "Piano", "home", 10000.0)],
    }
    return Bronze.by_name(
        lambda name: frame(spark, SCHEMAS[f"shop_{name}"], data[name])
    )


def test_quality_layers_refresh_is_correct_and_idempotent(spark, bronze, tmp_path):
    for _ in range(2):
        layers = QualityLayers(spark, str(tmp_path))
        layers.refresh(bronze)
        assert by_key(layers.gold.read(), "order_id", "total_value") == {
            1: 10,
            3: 500,
            4: 505,
            5: 10000,
            None: 5,
        }
        assert rows(layers.silver.read(), "city") == {("Porto",): 5}
        assert_rows(layers.fraud.read().select("order_id"), [(4,)])
        assert_rows(
            layers.metrics.read()
            .filter("failed_rows > 0")
            .select("rule", "checked_rows", "failed_rows"),
            [
                ("valid_quantity", 7, 2),
                ("valid_date", 7, 1),
                ("unique_order", 7, 1),
                ("suspicious_high_value", 5, 1),
                ("suspicious_quantity", 5, 2),
            ],
        )


def test_negative_revenue_fails_before_gold_write_and_records_metrics(
    spark, bronze, tmp_path
):
    layers = QualityLayers(spark, str(tmp_path), silver_rules=[])
    with pytest.raises(ExpectationFailed, match="valid_revenue"):
        layers.refresh(bronze)
    assert not layers.gold.exists()
    assert by_key(layers.metrics.read(), "rule", "failed_rows")["valid_revenue"] == 1


def test_validating_first_keeps_order_with_invalid_latest_record(bronze):
    assert rows(get_validated_sales(bronze), "order_id") == {
        **{(order_id,): 1 for order_id in range(1, 6)},
        (None,): 4,
    }


def test_reconciliation_accounts_for_all_rows(bronze):
    assert_rows(reconcile(bronze), [(11, 1, 10, 20, 13, 2, 5)])


def test_daily_revenue_prunes_string_columns(spark, sample_dir):
    assert ":string" not in get_physical_plan(
        aggregate_daily_revenue(
            build_weighted_sales(read_shop_tables(spark, sample_dir)), weighted_value()
        )
    )


def write_landing_files(landing, name, **lines_by_table):
    for table_name in Bronze._fields:
        (landing / table_name).mkdir(parents=True, exist_ok=True)
        (landing / table_name / name).write_text(
            "\n".join(["header", *lines_by_table.get(table_name, ())])
        )


def test_incremental_gold_matches_full_refresh_after_late_data_and_crash(
    spark, tmp_path
):
    landing = tmp_path / "landing"

    def refresh():
        layers = SalesLayers(spark, f"{tmp_path}/incremental")
        catch_up(spark, layers.incremental_refresh(str(landing)))
        return layers

    orders = [f"1,1,1,1,{MONDAY}", f"2,2,1,2,{MONDAY}", f"3,2,2,3,{TUESDAY}", "4,1,1,,"]
    write_landing_files(
        landing,
        "1.csv",
        orders=orders,
        customers=["1,Ana,Faro"],
        products=["1,Pen,home,5"],
    )
    assert by_key(refresh().gold.read(), "date", "revenue") == {
        date(2026, 1, 5): 5,
        None: None,
    }

    write_landing_files(
        landing,
        "2.csv",
        orders=[f"5,1,2,1,{TUESDAY}"],
        customers=["1,Ana,Porto", "2,Bo,"],
        products=["2,Mug,,100"],
    )
    with crash_before_commit("daily_sales"):
        refresh()
    refresh()
    incremental = refresh()
    rebuilt = SalesLayers(spark, f"{tmp_path}/rebuilt")
    rebuilt.refresh(str(landing))
    rebuilt.refresh(str(landing))
    assert by_key(rebuilt.gold.read(), "date", "revenue") == {
        date(2026, 1, 5): 20,
        date(2026, 1, 6): 500,
        None: None,
    }
    assert rows(incremental.gold.read()) == rows(rebuilt.gold.read())
    assert rows(incremental.bronze["orders"].read()) == rows(
        rebuilt.bronze["orders"].read()
    )


def test_forecast_matches_least_squares_fit(spark):
    rng = np.random.default_rng(7)
    days = np.arange(-10, 27)
    revenue = np.where(days % 5 == 2, 0, rng.uniform(0, 100, len(days)) + 3 * days)
    data = [(None, int(day), amount) for day, amount in zip(days, revenue) if amount]
    daily_df = frame(spark, "series string, day int, revenue double", data)

    def build_design_matrix(epoch_days):
        return np.column_stack([epoch_days, np.eye(7)[epoch_days % 7]])

    forecast_days = np.arange(27, 41)
    predictions = (
        build_design_matrix(forecast_days)
        @ np.linalg.lstsq(build_design_matrix(days), revenue)[0]
    )
    expected = {
        date(1970, 1, 1) + timedelta(int(day)): value
        for day, value in zip(forecast_days, predictions)
    }
    assert by_key(
        weekday_trend_forecast(daily_df, "series"), "date", "forecast"
    ) == pytest.approx(expected)
    assert weekday_trend_forecast(daily_df.filter("day < 3"), "series").isEmpty()


def test_anomaly_scores_use_customer_and_product_baselines(spark):
    retail = [(n, n % 20, 1, 1 + n % 3, 10.0) for n in range(2000)]
    wholesale = [(n, 77, 2, 55 + n % 10, 10.0) for n in range(2000, 2100)]
    outliers = [(-1, 3, 1, 60, 10.0), (-2, 4, 3, 1, 9000.0), (-3, 5, 1, 10**6, 10.0)]
    new_customer_orders = [(-4, 99, 1, 2, 10.0)]
    schema = "order_id int, customer_id int, product_id int, quantity int, price double"
    scored_df = score_orders(
        frame(spark, schema, retail + wholesale + outliers + new_customer_orders)
    )
    assert by_key(scored_df.filter("is_anomaly"), "order_id", "over_fraud_limits") == {
        -1: False,
        -2: False,
        -3: True,
    }


def test_every_valid_order_gets_a_finite_score(large, odd_dir):
    scores = by_key(order_anomaly_scores(large, odd_dir), "order_id", "score")
    assert set(scores) == set(
        run_sql(odd_dir, SALES_QUALITY_LAYERS)["order_id"].to_pylist()
    )
    assert all(0 <= score < np.inf for score in scores.values())


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_quantiles_are_within_rank_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    values = defaultdict(list)
    sales_df = denormalize_sales(read_shop_tables(spark, data_dir)).filter(
        "price > 0 AND quantity > 0"
    )
    for category, value in rows(
        sales_df.selectExpr("category", "price * quantity")
    ).elements():
        values[category].append(value)
    quantiles = rows(approx_order_value_quantiles(spark, data_dir))
    assert {row[:2] for row in quantiles} == {
        (category, per_mille)
        for category in values
        for per_mille in QUANTILES_PER_MILLE
    }
    for category, per_mille, count, value in quantiles:
        sorted_values = sorted(values[category])
        ranks = range(
            bisect_left(sorted_values, value) + 1,
            bisect_right(sorted_values, value) + 1,
        )
        assert count == len(sorted_values)
        assert any(
            abs(rank - count * per_mille / 1000) <= 0.0002 * count + 1 for rank in ranks
        )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_hot_key_estimates_are_close_to_exact_counts(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    orders = records(load(spark, data_dir, "shop_orders"))
    exact_counts = Counter(
        (name, order[name])
        for order in orders
        for name in ("customer_id", "product_id")
    )
    hot_keys = {
        (name, value): counts
        for name, value, *counts in rows(approx_hot_keys(spark, data_dir))
    }
    assert {
        key
        for key, count in exact_counts.items()
        if key[1] is not None and count >= len(orders) / 100
    } <= set(hot_keys)
    for key, (estimate, total) in hot_keys.items():
        assert (
            total == len(orders)
            and exact_counts[key] >= total / 200
            and abs(estimate - exact_counts[key]) <= total / 400
        )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_column_profile_matches_exact_statistics(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    for name, df in read_shop_tables(spark, data_dir)._asdict().items():
        for column, values in df.toArrow().to_pydict().items():
            numeric_values = [
                float(value) for value in values if isinstance(value, int | float)
            ]
            padded_count = sum(
                isinstance(value, str) and value != value.strip(" ") for value in values
            )
            counts = (len(values), values.count(None), values.count(""), padded_count)
            distinct_count = pytest.approx(len(set(values) - {None}), rel=0.03)
            expected[name, column] = (
                *counts,
                min(numeric_values, default=None),
                max(numeric_values, default=None),
                distinct_count,
            )
    assert {
        row[:2]: row[2:] for row in rows(bronze_column_profile(spark, data_dir))
    } == expected


def test_unique_order_rule_reuses_key_counts_across_four_loads(large, tmp_path):
    orders = [(key, key % 100, key % 100, 1, MONDAY) for key in range(5000)]
    orders += [
        orders[0],
        (1, 1, 1, 5, TUESDAY),
        (2, 2, 2, None, None),
        *[(None, 1, 1, 1, MONDAY)] * 2,
    ]
    tables = {
        "shop_orders": orders,
        "shop_customers": [(key,) for key in range(100)],
        "shop_products": [(key, None, None, 2.5) for key in range(100)],
    }
    data_dir = write_tables(large, tmp_path, tables)
    results = []
    rows_read = count_rows_read(
        large, lambda: results.append(unique_order_rule(large, data_dir).toArrow())
    )
    assert_same_table(results[0], run_sql(data_dir, UNIQUE_ORDER_RULE))
    # Expected scans: five to join sales, one to count keys, four to write silver, and two for metrics on each of its three states.
    assert rows_read < 17 * len(orders)
