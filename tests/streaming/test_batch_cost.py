"""A small batch after many earlier ones opens only the partitions that it touches. The events are made up."""

import re
from collections import Counter
from datetime import date, timedelta
from functools import partial
from unittest.mock import patch

import pytest

from smeltery.plans.sales.ingest import compute_incremental_sales
from smeltery.plans.sales.model import Bronze, read_shop_tables
from smeltery.session import run_concurrently
from smeltery.sources.datasets import SCHEMAS
from smeltery.sources.landing import read_parquet
from smeltery.sources.table import Table
from smeltery.streaming.customers import CustomerHistory
from smeltery.streaming.ingest import TopicIngest
from smeltery.streaming.runner import catch_up
from smeltery.streaming.sessions import CartTracker, CheckoutMatcher, VisitCutter
from tests.streaming.test_streams import click, make_message, timestamp_at_minute
from tests.support import frame, get_physical_plan

MINUTES_PER_DAY = 24 * 60
ROW_FACTORIES = {
    CartTracker: (
        "clickstream_events",
        lambda day: click("s", day * MINUTES_PER_DAY + 600, "add_to_cart"),
    ),
    CheckoutMatcher: (
        "topic_messages",
        lambda day: make_message(1, str(day), day * MINUTES_PER_DAY + 600, "checkout"),
    ),
    VisitCutter: (
        "topic_messages",
        lambda day: make_message(1, str(day), day * MINUTES_PER_DAY + 600),
    ),
    CustomerHistory: (
        "customer_profiles",
        lambda day: {"customer_id": str(day), "regis_date": date(2026, 1, 1)},
    ),
}


def run_job_in_batches(spark, root, job_type, dataset, content, rows_per_batch=1000):
    rows = frame(spark, SCHEMAS[dataset], content).coalesce(1)
    rows.write.mode("append").option("maxRecordsPerFile", rows_per_batch).parquet(
        f"{root}/inbox"
    )
    job = job_type(spark, f"{root}/job")
    catch_up(
        spark,
        job.writer(
            read_parquet(spark.readStream, f"{root}/inbox", rows.schema, batch_bytes=1)
        ),
        1,
    )
    return job


def test_a_new_row_and_a_stray_old_one_open_their_partitions_and_at_most_the_next_day(
    spark, tmp_path
):
    def deliver_days(job_type, days, rows_per_batch):
        dataset, row_of = ROW_FACTORIES[job_type]
        run_job_in_batches(
            spark,
            tmp_path / job_type.__name__,
            job_type,
            dataset,
            map(row_of, days),
            rows_per_batch,
        )

    run_concurrently(
        spark,
        *[partial(deliver_days, job_type, range(30), 1) for job_type in ROW_FACTORIES],
    )
    with patch.object(Table, "_load", autospec=True, side_effect=Table._load) as load:
        run_concurrently(
            spark,
            *[
                partial(deliver_days, job_type, [2.01, 30], 2)
                for job_type in ROW_FACTORIES
            ],
        )
    opened = {
        folder.partition("/")[2]
        for call in load.call_args_list
        for folder in call.args[2]
    }
    assert Counter(re.match("_[a-z]+", name)[0] for name in opened if name) == {
        "_bucket": 2,
        "_days": 1,
        "_slot": 3,
    }


def test_a_visit_of_several_days_is_found_from_any_of_them(spark, tmp_path):
    steady = [
        make_message(0, str(time), time) for time in range(0, 3 * MINUTES_PER_DAY, 30)
    ]
    run_job_in_batches(spark, tmp_path, VisitCutter, "topic_messages", steady)
    job = run_job_in_batches(
        spark,
        tmp_path,
        VisitCutter,
        "topic_messages",
        [make_message(1, "late", MINUTES_PER_DAY + 600, "payment")],
    )
    (visit,) = job.visits.read().toArrow().to_pylist()
    assert tuple(visit.values()) == (
        "s",
        timestamp_at_minute(0),
        timestamp_at_minute(3 * MINUTES_PER_DAY) - timedelta(minutes=30),
        len(steady) + 1,
        1,
    )


def test_a_backlog_of_parquet_files_comes_in_bounded_batches(spark, tmp_path):
    schema = SCHEMAS["topic_messages"]
    backlog = frame(spark, schema, [make_message(n, str(n)) for n in range(3)])
    backlog.write.option("maxRecordsPerFile", 1).save(f"{tmp_path}/in")
    job = TopicIngest(spark, f"{tmp_path}/job")
    catch_up(
        spark,
        job.writer(
            read_parquet(spark.readStream, f"{tmp_path}/in", schema, batch_bytes=1)
        ),
    )
    assert job.bronze.head().position == 2


@pytest.mark.parametrize("new_customers", [[], [(5, "Ana", "Faro")]])
def test_old_orders_are_searched_only_for_newly_landed_ids(
    spark, sample_dir, new_customers
):
    content = {
        "orders": [(1, 1, 1, 1, None)],
        "customers": new_customers,
        "products": [],
    }
    new = Bronze.by_name(
        lambda name: frame(spark, SCHEMAS[f"shop_{name}"], content[name])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        compute_incremental_sales(read_shop_tables(session, sample_dir), new)
    )
    scans = [line for line in plan.splitlines() if "shop_orders" in line]
    assert ["GreaterThanOrEqual(customer_id,5)" in scan for scan in scans] == [
        True
    ] * len(new_customers)
