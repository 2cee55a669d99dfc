"""Tests for report boundary cases and ties, using small synthetic inputs and hand-computed results."""

import json
from datetime import date, timedelta
from itertools import count

import pytest

from smeltery.operators.funnels import ordered_funnel
from smeltery.plans.admissions.feed import patient_feed_commit_summary
from smeltery.plans.clickstream import attribution, journeys, sessions, silver, traffic
from smeltery.plans.customers.snapshots import customer_history_from_snapshots
from smeltery.plans.sales import affinity, cohorts, reports
from smeltery.plans.topic import monitoring
from smeltery.sources.datasets import SCHEMAS
from tests.support import assert_rows, frame, utc, write_tables

SECONDS_PER_DAY = 86_400
JUNE_1, JUNE_2, JUNE_8 = (date(2026, 6, day) for day in (1, 2, 8))
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)

_counter = count(1000)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(spark, tmp_path, tables))


def second(offset_seconds):
    return utc("2026-06-01") + timedelta(seconds=offset_seconds)


def click(session_id, time, event_type, **columns):
    """Build a clickstream event with an auto-incrementing event ID."""
    event = {
        "event_id": str(next(_counter)),
        "session_id": session_id,
        "event_time": second(time),
    }
    return {**event, "event_type": event_type, **columns}


def make_message(offset, event_id, time=0, partition=0, key=b"s", **fields):
    """Build a topic message enqueued `offset` seconds after the base timestamp."""
    event = {
        "event_id": event_id,
        "event_time": second(time).isoformat()[:-6],
        "session_id": "s",
        **fields,
    }
    return partition, offset, second(offset), key, json.dumps(event).encode()


def test_session_funnel_requires_all_earlier_steps_in_any_order(run):
    steps = {
        "a": ["product_click", "page_view"],
        "b": ["page_view", "add_to_cart"],
        "c": ["Page_View", "purchase"],
    }
    events = [
        click(session, time, step)
        for session in steps
        for time, step in enumerate(steps[session])
    ]
    assert_rows(
        run(sessions.session_funnel, clickstream_events=events * 2).drop("step"),
        [
            (1, 2, None, 1),
            (2, 1, 0.5, 0.5),
            (3, 0, 0, 0),
            (4, 0, None, 0),
            (5, 0, None, 0),
        ],
    )


def test_ordered_funnel_distinguishes_out_of_order_from_missing_steps(spark):
    paths = {
        "tied": "a0 b0 c0",
        "again": "b0 a1 b2 c3",
        "swapped": "a1 b3 c2",
        "skipped": "a0 c1",
        "lost": "c0 x1",
    }
    events = [
        click(session, int(time), step)
        for session in paths
        for step, time in paths[session].split()
    ]
    counts = ordered_funnel(
        frame(spark, SCHEMAS["clickstream_events"], events), ["a", "b", "c"]
    )
    assert_rows(
        counts.select(
            "step",
            "sessions",
            "ordered_sessions",
            "missing_sessions",
            "out_of_order_sessions",
        ),
        [("a", 4, 4, 0, 0), ("b", 3, 3, 0, 1), ("c", 3, 2, 2, 1)],
    )


def test_session_outcomes_prefer_purchase_to_abandon_and_break_ties_by_lowest_id(run):
    events = [
        click("a", 0, "page_view", user_id=None, traffic_source="email"),
        click(
            "a", 0, "purchase", user_id="u", traffic_source="direct", total_value=5.0
        ),
        click("a", 9, "cart_abandon", total_value=7.0),
        *[click("b", 1, "checkout_start"), click("c", 2, "product_click")],
    ]
    assert_rows(
        run(sessions.session_outcomes, clickstream_events=events * 2),
        [
            ("a", None, "email", second(0), second(9), 3, "purchased", 5),
            ("b", None, None, second(1), second(1), 1, "abandoned", 0),
            ("c", None, None, second(2), second(2), 1, "browsed", 0),
        ],
    )


def test_step_with_same_timestamp_as_predecessor_is_in_order(run):
    events = [
        *[click("tied", 5, "product_click"), click("tied", 5, "page_view")],
        *[
            click("early", 4, "product_click"),
            click("early", 5, "page_view"),
            click("early", 6, "product_click"),
        ],
        click("alone", 1, "cart_abandon"),
    ]
    assert_rows(
        run(sessions.session_step_violations, clickstream_events=events),
        [
            (
                "early",
                "product_click",
                "page_view",
                second(4),
                second(5),
                "out_of_order",
            ),
            ("alone", "cart_abandon", "add_to_cart", second(1), None, "missing"),
        ],
    )


def test_conversion_cube_distinguishes_null_source_from_grand_total(run):
    events = [
        click("a", 0, "add_to_cart", traffic_source="email"),
        *[
            click("a", 1, "purchase", total_value=2.0),
            click("a", 2, "purchase", total_value=3.0),
        ],
        click("b", 0, "page_view"),
    ]
    cube = run(sessions.conversion_by_entry, clickstream_events=events * 2)
    assert_rows(
        cube.filter("rolled_up IN (3, 7)").drop("device", "country"),
        [
            (3, "email", 1, 1, 1, 1, 5),
            (3, None, 1, 0, 0, 0, 0),
            (7, None, 2, 1, 1, 0.5, 5),
        ],
    )


def test_transitions_are_ordered_by_time_then_id_and_end_in_null(run):
    events = [
        click("s", 0, "b"),
        click("s", 0, "a"),
        click("s", 1.5, "b"),
        click("t", 4, "a"),
        click("t", 1, "b"),
    ]
    assert_rows(
        run(journeys.event_transitions, clickstream_events=events * 2),
        [
            ("b", "a", 2, 2 / 3, 1.5),
            ("b", None, 1, 1 / 3, None),
            ("a", "b", 1, 0.5, 1.5),
            ("a", None, 1, 0.5, None),
        ],
    )


def test_step_names_are_normalized_across_sources(run):
    messages = [
        make_message(
            1, "a", SECONDS_PER_DAY - 1, event_type="payment", price=2, quantity=3
        ),
        make_message(
            2, "a", SECONDS_PER_DAY, event_type="payment", price=9, quantity=9
        ),
        make_message(3, "b", SECONDS_PER_DAY, event_type="refund"),
    ]
    clicks = [
        click("s", 0, "purchase", price=4.0, quantity=1),
        click("s", 1, "purchase"),
        click("s", 2, "payment"),
    ]
    assert_rows(
        run(
            traffic.unified_daily_steps,
            topic_messages=messages,
            clickstream_events=clicks * 2,
        ),
        [
            *[
                ("topic", JUNE_1, "purchase", 1, 1, 6),
                ("topic", JUNE_2, "other", 1, 1, None),
            ],
            *[
                ("clickstream", JUNE_1, "purchase", 2, 1, 4),
                ("clickstream", JUNE_1, "other", 1, 1, None),
            ],
        ],
    )


def test_clickstream_rules_accept_boundary_values(run):
    base = {
        "page": "cart",
        "product_category": "home",
        "device": "tablet",
        "browser": "Edge",
        "product_id": "p",
    }
    amounts = {
        "low": (20, 1, 20.004),
        "high": (800, 2, 1600),
        "dear": (800.5, 1, 800.506),
        "blank": (20, None, 20),
    }
    events = [
        click(
            session,
            0,
            "purchase",
            traffic_source="email",
            price=price,
            quantity=units,
            total_value=total,
            **base,
        )
        for session, (price, units, total) in amounts.items()
    ]
    assert_rows(
        run(silver.clickstream_rule_violations, clickstream_events=events * 2).select(
            "session_id", "rule"
        ),
        [
            ("dear", "price"),
            ("dear", "total_value"),
            ("blank", "quantity"),
            ("blank", "total_value"),
        ],
    )


def test_purchase_attribution_uses_seven_day_lookback(run):
    starts = {
        "too old": -1,
        "oldest": 0,
        "own": 5,
        "tied": 7 * SECONDS_PER_DAY,
        "after": 7 * SECONDS_PER_DAY + 1,
    }
    events = [
        *[
            click(name, time, "page_view", user_id="u", traffic_source=name)
            for name, time in starts.items()
        ],
        click("own", 7 * SECONDS_PER_DAY, "purchase", total_value=90.0),
        click("too old", 7 * SECONDS_PER_DAY, "purchase", total_value=8.0),
        *[
            click(name, 0, "purchase", user_id="", total_value=value)
            for name, value in {"x": 1.0, "y": None}.items()
        ],
    ]
    assert_rows(
        run(attribution.purchase_attribution, clickstream_events=events * 2),
        [
            *[
                (JUNE_8, "too old", 1, 8, 0, 2),
                (JUNE_8, "oldest", 2, 90, 0, 32),
                (JUNE_8, "own", 2, 0, 0, 32),
            ],
            *[(JUNE_8, "tied", 2, 0, 98, 32), (JUNE_1, None, 2, 1, 1, 1)],
        ],
    )


def test_topic_rules_validate_only_first_deliveries(run):
    messages = [
        make_message(
            1,
            "a",
            event_type="payment",
            status="confirmed",
            payment_method="pix",
            price=20,
            quantity=3,
        ),
        make_message(2, "a", event_type="broken"),
        make_message(
            3,
            "b",
            key=None,
            event_type="checkout",
            status="confirmed",
            price=800,
            quantity=4,
        ),
        make_message(4, "c", event_type="Payment", price=19.99),
    ]
    failure_counts = {
        "known_type": 1,
        "payment_fields": 1,
        "price_range": 1,
        "quantity_range": 2,
        "key_is_session": 1,
    }
    metrics = run(monitoring.topic_rule_metrics, topic_messages=messages)
    assert_rows(
        metrics,
        [(JUNE_1, rule, 3, num_failed) for rule, num_failed in failure_counts.items()],
    )


def test_partition_load_breaks_hot_key_ties_by_lowest_bytes(run):
    keys = [(0, b"\x80"), (0, b"\x7f"), (0, None), (0, None), (1, None)]
    messages = [
        (partition, 10 * n, second(0), key, key and b"abc")
        for n, (partition, key) in enumerate(keys)
    ]
    partition_load = run(monitoring.topic_partition_load, topic_messages=messages)
    assert_rows(
        partition_load,
        [(0, 4, 6, 0, 30, 2, 2, "7f", 1), (1, 1, 0, 40, 40, 0, 1, None, 0)],
    )


def test_event_is_late_only_when_over_ten_minutes_behind_its_partition(run):
    messages = [
        make_message(1, "a", 1000),
        make_message(2, "b", 400),
        make_message(3, "c", 399.5),
        make_message(4, "d", 0, partition=1),
    ]
    late_events = run(monitoring.topic_late_events, topic_messages=messages)
    assert_rows(late_events, [(0, 3, "c", second(399.5), second(1000), 600.5, -396.5)])


def test_redelivered_payloads_differ_when_value_moves_to_another_field(run):
    messages = [
        *[make_message(offset, "same", price=1) for offset in (1, 2, 9)],
        *[
            make_message(3, "moved", user_id="x"),
            make_message(4, "moved", product_id="x"),
            make_message(5, "once"),
        ],
    ]
    gaps = run(monitoring.topic_redelivery_gaps, topic_messages=messages)
    assert_rows(
        gaps, [("same", 3, second(1), 8, False), ("moved", 2, second(3), 1, True)]
    )


def test_sales_rollup_counts_distinct_customers_at_each_level(run):
    orders = [
        (1, 1, 1, 2, "2026-01-31 23:59:59"),
        (2, 1, 1, 3, "2026-02-01"),
        (3, 1, 1, None, None),
    ]
    dims = {
        "shop_customers": [(1, "Ana", "Faro")] * 2,
        "shop_products": [(1, "Pen", "home", 10.0)],
    }
    assert_rows(
        run(reports.sales_rollup, shop_orders=orders, **dims)
        .filter("depth <= 2")
        .drop("category", "city"),
        [
            *[
                (0, None, None, 6, 1, 10, 100),
                (1, 2026, None, 4, 1, 10, 100),
                (1, None, None, 2, 1, None, None),
            ],
            *[
                (2, 2026, 1, 2, 1, 4, 40),
                (2, 2026, 2, 2, 1, 6, 60),
                (2, None, None, 2, 1, None, None),
            ],
        ],
    )


def test_top_products_break_ties_by_lowest_id(run):
    orders = [
        (None, 1, product, units, "2026-01-05")
        for product, units in [*enumerate([1] * 7), (6, 1), (6, -9)]
    ]
    products = [(product, None, None, 1.0 + product) for product in range(7)]
    top = run(
        reports.top_products_per_month,
        shop_orders=orders,
        shop_customers=[(1,)],
        shop_products=products,
    )
    assert_rows(
        top,
        [
            (JANUARY, None, 1, 6, 2, 14),
            *[(JANUARY, None, n + 2, n, 1, n + 1) for n in range(4)],
        ],
    )


def test_monitor_thresholds_are_inclusive_and_fraud_thresholds_are_exclusive(run):
    sales = [
        (1, 1, 100, "2026-01-01"),
        (1, 2, 1, "2026-01-02"),
        (1, 1, 99, "2026-01-03"),
        (2, 1, 99, "2026-01-01"),
    ]
    orders = [
        (order_id, *sale)
        for order_id, sale in enumerate([*sales, (3, 1, 101, "2026-01-01")])
    ]
    dims = {
        "shop_customers": [(1,), (2,), (3,)],
        "shop_products": [(1, None, None, 1.0), (2, None, None, 10000.0)],
    }
    assert_rows(
        run(reports.suspicious_customers, shop_orders=orders * 2, **dims),
        [
            (1, 3, 1, 1, 0, 10100, utc("2026-01-02")),
            (3, 1, 0, 1, 1, 101, utc("2026-01-01")),
        ],
    )


def test_cohort_retention_includes_every_month_since_cohort_start(run):
    sales = [(1, 2, "2026-01-31"), (2, 2, "2026-01-01"), (1, 6, "2026-03-01")]
    sales += [(3, 0, "2026-01-01"), (3, 1, "2026-02-01")]
    orders = [
        (order_id, customer, 1, quantity, day)
        for order_id, (customer, quantity, day) in enumerate(sales)
    ]
    dims = {
        "shop_customers": [(1,), (2,), (3,)],
        "shop_products": [(1, None, None, 1.0)],
    }
    assert_rows(
        run(cohorts.customer_cohort_retention, shop_orders=orders, **dims),
        [
            *[
                (JANUARY, 0, 2, 2, 1, 4, 2),
                (JANUARY, 1, 2, 0, 0, 0, 2),
                (JANUARY, 2, 2, 1, 0.5, 6, 5),
            ],
            *[(FEBRUARY, 0, 1, 1, 1, 1, 1), (FEBRUARY, 1, 1, 0, 0, 0, 1)],
        ],
    )


@pytest.mark.parametrize("wide_from", [1, 5, 100])
def test_product_similarity_is_independent_of_wide_basket_threshold(spark, wide_from):
    baskets = {0: [1, 2, 3, 4, 5], 1: [1, 5], 2: [2]}
    orders = frame(
        spark,
        SCHEMAS["shop_orders"],
        [(1, key, item, 1) for key in baskets for item in baskets[key] * 2],
    )
    assert_rows(
        affinity.find_similar_products(orders, places=1, wide_from=wide_from).drop(
            "place"
        ),
        [(1, 5, 2, 1), (2, 3, 1, 0.5), (3, 4, 1, 1), (4, 3, 1, 1), (5, 1, 2, 1)],
    )


def test_commit_summary_reports_row_count_after_each_commit(run):
    changes = [
        (0, 1, "insert"),
        (0, 1, "insert"),
        (0, None, "insert"),
        (4, 1, "delete"),
        (4, 2, "update_preimage"),
    ]
    feed = [
        {
            "_commit_version": version,
            "patient_id": patient,
            "_change_type": change_type,
            "_commit_timestamp": second(i),
        }
        for i, (version, patient, change_type) in enumerate(changes)
    ]
    assert_rows(
        run(patient_feed_commit_summary, patient_feed=feed),
        [
            (0, second(2), 3, 0, 0, 0, 1, True, 3),
            (4, second(4), 0, 1, 0, 1, 2, False, 1),
        ],
    )


def test_deleted_and_reinserted_customer_gets_new_version(run):
    snapshots = [
        (1, "A", None, 0),
        (1, "A", None, 2),
        (1, "A", "", 3),
        (None, "B", None, 5),
    ]
    snapshots += [(1, "A", "", 9), (1, None, "z", 9)]
    assert_rows(
        run(customer_history_from_snapshots, customer_snapshots=snapshots).drop(
            "id", "name"
        ),
        [
            (None, 0, 3, False, "update"),
            ("", 3, 5, False, "delete"),
            ("", 9, None, True, None),
        ],
    )
