"""A stream that runs on through many small batches, most of them out of order, ends with the batch result."""

import os
from concurrent.futures import ThreadPoolExecutor
from operator import attrgetter

import pyarrow.parquet as pq

from smeltery.sources.datasets import SCHEMAS
from smeltery.sources.events import DELIVERY_ORDER
from smeltery.sources.landing import read_parquet
from smeltery.streaming import sql
from smeltery.streaming.customers import CustomerHistory
from smeltery.streaming.runner import catch_up
from smeltery.streaming.sessions import CartTracker, CheckoutMatcher, VisitCutter
from smeltery.streaming.totals import CategoryTrend, DepartmentTotals
from tests.support import assert_same_table, run_sql

NUM_BATCHES = 8
JOBS = [
    (CartTracker, "clickstream_events", "read", sql.STREAM_CART_TIMEOUTS),
    (CategoryTrend, "clickstream_events", "windows.read", sql.STREAM_CATEGORY_TREND),
    (
        CheckoutMatcher,
        "topic_messages",
        "matches.read",
        sql.STREAM_CHECKOUT_PAYMENT_MATCH,
    ),
    (VisitCutter, "topic_messages", "visits.read", sql.STREAM_SESSION_VISITS),
    (
        CustomerHistory,
        "customer_profiles",
        "dimension.read",
        sql.STREAM_CUSTOMER_HISTORY,
    ),
    (DepartmentTotals, "patient_feed", "totals.read", sql.STREAM_DEPARTMENT_TOTALS),
]


def write_one_file_per_batch(table, folder):
    folder.mkdir(parents=True)
    size = table.num_rows // NUM_BATCHES + 1
    for number in range(NUM_BATCHES):
        pq.write_table(table.slice(number * size, size), folder / f"{number}.parquet")
        os.utime(folder / f"{number}.parquet", (1_700_000_000 + number,) * 2)


def test_many_small_batches(spark, tied_dir, tmp_path):
    def check(job_type, dataset, result, expected):
        root = tmp_path / job_type.__name__
        table = pq.read_table(f"{tied_dir}/{dataset}.parquet")
        if dataset == "topic_messages":
            table = table.sort_by([(name, "ascending") for name in DELIVERY_ORDER])
        write_one_file_per_batch(table, root / "inbox")
        job = job_type(spark, f"{root}/job")
        stream = read_parquet(
            spark.readStream, f"{root}/inbox", SCHEMAS[dataset], batch_bytes=1
        )
        catch_up(spark, job.writer(stream))
        assert_same_table(
            attrgetter(result)(job)().toArrow(), run_sql(tied_dir, expected)
        )

    with ThreadPoolExecutor(len(JOBS)) as pool:
        for running in [pool.submit(check, *job) for job in JOBS]:
            running.result()
