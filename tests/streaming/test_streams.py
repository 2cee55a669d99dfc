"""Tests for streaming jobs with late data, redeliveries and crashes. All events, including malformed ones, are synthetic."""

import json
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from smeltery.sources.datasets import SCHEMAS, load
from smeltery.streaming.customers import CustomerHistory
from smeltery.streaming.dedup import EventDeduplicator
from smeltery.streaming.ingest import CaptureIngest, TopicIngest
from smeltery.streaming.runner import catch_up, replay
from smeltery.streaming.sales import SalesRouter
from smeltery.streaming.sessions import CartTracker, CheckoutMatcher, VisitCutter
from smeltery.streaming.totals import CategoryTrend, DepartmentTotals, PaymentWindows
from tests.support import assert_rows, by_key, crash_before_commit, frame, utc

MINUTES_PER_WEEK = 7 * 24 * 60


def timestamp_at_minute(minute):
    return utc("2026-06-01") + timedelta(minutes=minute)


def make_message(
    enqueued_minute,
    event_id,
    event_minute=0,
    event_type="page_view",
    session_id="s",
    **fields,
):
    """Build a topic message row. Enqueue and event times are offsets in minutes from the base timestamp."""
    event_time = timestamp_at_minute(event_minute).replace(tzinfo=None).isoformat()
    event = {
        "event_id": event_id,
        "event_time": event_time,
        "event_type": event_type,
        "session_id": session_id,
        **fields,
    }
    return (
        0,
        enqueued_minute,
        timestamp_at_minute(enqueued_minute),
        None,
        json.dumps(event).encode(),
    )


def click(session_id, event_minute, event_type):
    return (
        f"{session_id} {event_minute} {event_type}",
        timestamp_at_minute(event_minute),
        None,
        session_id,
        event_type,
    )


@pytest.fixture
def consume(spark, tmp_path):
    """Return a job runner that crashes each batch just before ``crash_at`` commits, then restarts with a new job instance."""

    def run_with_restarts(job_type, dataset, batches, crash_at, *lookup_dfs):
        input_dir = f"{tmp_path}/inbox"
        root = f"{tmp_path}/job"

        def run_job():
            job = job_type(spark, root)
            catch_up(
                spark,
                job.writer(
                    spark.readStream.schema(SCHEMAS[dataset]).parquet(input_dir),
                    *lookup_dfs,
                ),
            )
            return job

        for batch in batches:
            frame(spark, SCHEMAS[dataset], batch).write.mode("append").parquet(
                input_dir
            )
            with crash_before_commit(crash_at):
                run_job()
            job = run_job()
        return job

    return run_with_restarts


@pytest.mark.parametrize("crash_at", ["shop_events", "dead_letters"])
def test_each_message_is_routed_to_exactly_one_table(consume, crash_at):
    batches = [
        [make_message(1, "a"), (0, 2, timestamp_at_minute(2), None, b"\xff")],
        [make_message(3, "a"), (0, 4, timestamp_at_minute(4), None, None)],
    ]
    job = consume(TopicIngest, "topic_messages", batches, crash_at)
    assert by_key(job.bronze.read(), "msg_offset", "event_id") == {1: "a", 3: "a"}
    assert by_key(job.dead_letters.read(), "msg_value", "reason") == {
        b"\xff": "not_utf8",
        None: "empty",
    }


def test_capture_files_are_loaded_exactly_once(spark, tmp_path):
    folder = tmp_path / "captures"
    folder.mkdir()
    job = CaptureIngest(spark, f"{tmp_path}/job")
    for name in ("a", "b"):
        (folder / name).write_bytes(
            b"starting up\n\n" + make_message(0, name)[-1] + b"\n"
        )
        with crash_before_commit("quarantine"):
            catch_up(spark, job.writer(str(folder)))
        catch_up(spark, job.writer(str(folder)))
    catch_up(spark, job.writer(str(folder)))
    assert by_key(job.bronze.read(), "file_name", "event_id") == {"a": "a", "b": "b"}
    assert_rows(
        job.quarantine.read(), [(name, "starting up", "not_object") for name in "ab"]
    )


def test_lost_checkpoint_fails_instead_of_skipping_batches(spark, tmp_path):
    folder = tmp_path / "captures"
    folder.mkdir()
    job = CaptureIngest(spark, f"{tmp_path}/job")
    for name in ("a", "b"):
        (folder / name).write_bytes(make_message(0, name)[-1])
        catch_up(spark, job.writer(str(folder)))
    with pytest.raises(StreamingQueryException, match="ahead of its checkpoint"):
        catch_up(
            spark,
            job.writer(str(folder)).option("checkpointLocation", f"{tmp_path}/fresh"),
        )


def test_deduplication_writes_only_first_delivery_to_silver(consume):
    batches = [
        [
            make_message(2, "a", price=2),
            make_message(1, "a", price=3),
            make_message(3, "a", price=1),
        ],
        [
            make_message(MINUTES_PER_WEEK, "a", price=4),
            make_message(MINUTES_PER_WEEK + 1, "a", price=5),
            make_message(MINUTES_PER_WEEK + 2, "late", -MINUTES_PER_WEEK, price=6),
        ],
        [make_message(-9 * MINUTES_PER_WEEK, "enqueued long ago", price=7)],
    ]
    job = consume(EventDeduplicator, "topic_messages", batches, "job")
    assert by_key(job.table.read(), "event_id", "price") == {
        "a": 3,
        "late": 6,
        "enqueued long ago": 7,
    }


def test_late_payment_is_counted_once_in_its_event_time_window(consume):
    def make_payment(enqueued_minute, event_id, event_minute, status="confirmed"):
        return make_message(
            enqueued_minute,
            event_id,
            event_minute,
            "payment",
            status=status,
            price=10,
            quantity=2,
        )

    batches = [
        [
            make_payment(1, "a", 59),
            make_payment(2, "b", MINUTES_PER_WEEK),
            make_payment(3, "c", 5, "pending"),
        ],
        [make_payment(4, "a", 59), make_payment(5, "d", 0), make_payment(6, "c", 5)],
    ]
    job = consume(PaymentWindows, "topic_messages", batches, "hourly")
    assert_rows(
        job.hourly.read(),
        [
            (timestamp_at_minute(0), None, 2, 40),
            (timestamp_at_minute(MINUTES_PER_WEEK), None, 1, 20),
        ],
    )


def test_event_is_counted_once_in_each_of_four_sliding_windows(consume):
    purchase = click("s", 60, "purchase")
    job = consume(
        CategoryTrend,
        "clickstream_events",
        [[purchase, purchase], [purchase, click("s", 59, "add_to_cart")]],
        "job",
    )
    counts = {0: (1, 0), 15: (1, 1), 30: (1, 1), 45: (1, 1), 60: (0, 1)}
    assert_rows(
        job.windows.read(),
        [(timestamp_at_minute(start), None, 0, *counts[start]) for start in counts],
    )


def test_late_events_update_cart_outcomes(consume):
    on_time = [
        *[
            click(session_id, 10, "add_to_cart")
            for session_id in ("rescued", "idle", "tied", "moved")
        ],
        *[
            click("tied", 20, "cart_abandon"),
            click("moved", 35, "purchase"),
            click("fresh", 70, "add_to_cart"),
        ],
        click("visitor", 100, "page_view"),
    ]
    late = [
        click("rescued", 40, "purchase"),
        click("tied", 20, "purchase"),
        click("moved", 0, "add_to_cart"),
    ]
    assert_rows(
        consume(
            CartTracker, "clickstream_events", [on_time, late], "cart_verdicts"
        ).read(),
        [
            ("rescued", timestamp_at_minute(10), "purchased", timestamp_at_minute(40)),
            ("idle", timestamp_at_minute(10), "timed_out", timestamp_at_minute(40)),
            ("tied", timestamp_at_minute(10), "purchased", timestamp_at_minute(20)),
            ("moved", timestamp_at_minute(0), "timed_out", timestamp_at_minute(30)),
            ("fresh", timestamp_at_minute(70), "open", None),
        ],
    )


def test_checkouts_match_payments_regardless_of_arrival_order(consume):
    batches = [
        [
            make_message(1, "c1", 0, "checkout"),
            make_message(2, "p30", 30, "payment"),
            make_message(3, "p130", 130, "payment"),
        ],
        [
            *[
                make_message(4, "p10", 10, "payment"),
                make_message(5, "c2", 100, "checkout"),
                make_message(6, "c3", 99, "checkout"),
            ],
            *[
                make_message(7, "c4", 0, "checkout", None),
                make_message(8, "p0", 0, "payment", None),
            ],
        ],
    ]
    matches_df = consume(
        CheckoutMatcher, "topic_messages", batches, "matches"
    ).matches.read()
    assert by_key(matches_df, "checkout_id", "payment_id") == {
        "c1": "p10",
        "c2": "p130",
        "c3": None,
        "c4": None,
    }


def test_late_event_merges_two_visits(consume):
    batches = [
        [make_message(n, str(n), n) for n in (0, 20, 80, 100, 131)],
        [make_message(200, "bridge", 50, "payment")],
    ]
    job = consume(VisitCutter, "topic_messages", batches, "visits")
    assert_rows(
        job.visits.read(),
        [
            ("s", timestamp_at_minute(0), timestamp_at_minute(100), 5, 1),
            ("s", timestamp_at_minute(131), timestamp_at_minute(131), 1, 0),
        ],
    )


def test_late_records_split_backdate_and_remove_scd2_versions(consume):
    def make_profile(customer_id, name, day, load_minute):
        return (
            customer_id,
            name,
            None,
            None,
            None,
            date(2026, 1, day),
            timestamp_at_minute(load_minute),
        )

    on_time = [
        ("split", "A", 1),
        ("split", "A", 9),
        ("moved", "A", 5),
        ("removed", "A", 1),
        ("removed", "B", 5),
    ]
    late = [("split", "B", 5), ("moved", "A", 1), ("removed", "A", 5)]
    batches = [
        [make_profile(*row, load_minute) for row in batch]
        for load_minute, batch in enumerate([on_time, late])
    ]
    dimension_df = consume(
        CustomerHistory, "customer_profiles", batches, "dim_customer"
    ).dimension.read()
    assert_rows(
        dimension_df.selectExpr(
            "customer_id", "customer_name", "day(effective_from)", "day(end_date)"
        ),
        [
            *[("split", "A", 1, 5), ("split", "B", 5, 9), ("split", "A", 9, None)],
            *[("moved", "A", 1, None), ("removed", "A", 1, None)],
        ],
    )


def test_cdc_retractions_apply_even_when_they_arrive_before_inserts(consume):
    def make_change(department, discharge_minute, change_type):
        return (
            1,
            None,
            None,
            department,
            7,
            timestamp_at_minute(0),
            discharge_minute and timestamp_at_minute(discharge_minute),
            change_type,
            0,
            timestamp_at_minute(0),
        )

    batches = [
        [make_change("ICU", None, "insert"), make_change("Closed", 5, "delete")],
        [
            make_change("ICU", None, "update_preimage"),
            make_change("ICU", 2, "update_postimage"),
            make_change("Closed", 5, "insert"),
        ],
    ]
    assert_rows(
        consume(DepartmentTotals, "patient_feed", batches, "job").totals.read(),
        [(7, "ICU", 1, 0, 120)],
    )


def test_each_sale_is_routed_once(spark, consume):
    customers_df = frame(spark, SCHEMAS["shop_customers"], [(1, "Ana", "Faro")])
    products_df = frame(spark, SCHEMAS["shop_products"], [(1, "Pen", "home", 2.0)])
    batches = [
        [(quantity, 1, 1, quantity, timestamp_at_minute(0)) for quantity in batch]
        for batch in ([100, 0], [101, 1])
    ]
    job = consume(
        SalesRouter, "shop_orders", batches, "fraud_orders", customers_df, products_df
    )
    assert_rows(job.silver.read().select("quantity"), [(1,), (100,), (101,)])
    assert_rows(job.fraud.read().select("quantity"), [(101,)])
    assert by_key(job.quarantine.read(), "quantity", "failed_rules") == {
        0: "valid_quantity"
    }
    assert_rows(
        job.totals.read().drop("date"),
        [("clean", 2, 202), ("fraud", 1, 202), ("dropped", 1, 0)],
    )


def test_small_replay_limits_state_partitions_and_preserves_session_config(
    spark, tied_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    original_conf = session.conf.getAll
    feed_df = load(session, tied_dir, "patient_feed")
    replay(
        feed_df,
        feed_df["_commit_version"],
        DepartmentTotals(session, str(tmp_path)).writer,
    )
    assert (
        len(list(tmp_path.glob("_checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.getAll == original_conf
