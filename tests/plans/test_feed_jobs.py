"""Tests for erasure, city revenue and inferred member jobs under crashes and reruns. Customer data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smeltery import commands
from smeltery.plans.customers.erasure import (
    STORE_SCHEMAS,
    customer_stores,
    erase_deleted,
)
from smeltery.plans.customers.inferred_members import InferredMembers
from smeltery.plans.customers.snapshots import change_feed_table, record_changes
from smeltery.plans.sales.city_refresh import CitySales
from smeltery.sources.datasets import SCHEMAS
from tests.plans.test_sales import write_landing_files
from tests.support import assert_rows, crash_before_commit, frame, rows, utc


@pytest.mark.parametrize(
    ("table", "after_commits"), [("rejects", 0), ("rejects", 1), ("feed", 0)]
)
def test_erasure_purges_pii_from_all_files_after_crash(
    spark, tmp_path, table, after_commits
):
    snapshots = [
        (1, "gone", "gone", 0),
        (2, "Bo", "Faro", 0),
        (None, None, None, 1),
        (2, "Bo", "Faro", 2),
    ]
    record_changes(
        frame(spark, SCHEMAS["customer_snapshots"], snapshots), f"{tmp_path}/feed"
    )
    rows_by_store = {
        "snapshots": [(1, 0, "gone", "gone"), (2, 0, "Bo", "Faro")],
        "versions": [
            (1, "gone", "gone@example.test", "gone"),
            (1, "gone", " "),
            (1, "gone", "us@example.test"),
        ],
        "rejects": [
            (None, "gone", " GONE@example.test"),
            (1, "gone"),
            (None, "Di", ""),
            (2, "Bo", "us@example.test"),
        ],
        "facts": [(7, 1, 1, 1, None, "gone", "gone")] * 2,
    }
    feed = change_feed_table(spark, f"{tmp_path}/feed")
    stores = customer_stores(spark, str(tmp_path))
    for name, store in stores.items():
        store.replace(
            frame(spark, STORE_SCHEMAS[name], rows_by_store[name]).withColumn(
                "erased", F.lit(False)
            )
        )
    with crash_before_commit(table, after_commits):
        erase_deleted(feed, stores.values())
    assert erase_deleted(feed, stores.values()) == []
    file_contents = [
        pq.ParquetFile(file).read().to_pydict() for file in tmp_path.rglob("*.parquet")
    ]
    assert "Faro" in str(file_contents) and "gone" not in str(file_contents).lower()
    rejects = stores["rejects"].read().select("customer_id", "customer_name", "erased")
    assert_rows(
        rejects,
        [(None, None, True), (1, None, True), (None, "Di", False), (2, "Bo", False)],
    )
    assert rows(stores["facts"].read(), "order_id", "customer_id") == {(7, 1): 2}

    commits = [store.head() for store in (feed, *stores.values())]
    commands.erase_customers(spark, feed.path, str(tmp_path))
    assert [store.head() for store in (feed, *stores.values())] == commits


@pytest.mark.parametrize("table", ["sales", "city_sales"])
def test_sales_are_reassigned_when_customer_city_changes(spark, tmp_path, table):
    history = [{1: "Faro", 2: "Faro", 3: "Beja"}, {1: None, 2: "Faro"}]
    snapshots = [
        (key, "name", city, version)
        for version, cities in enumerate(history)
        for key, city in cities.items()
    ]
    record_changes(
        frame(spark, SCHEMAS["customer_snapshots"], snapshots), f"{tmp_path}/feed"
    )
    orders = frame(
        spark,
        SCHEMAS["shop_orders"],
        [(1, 1, 1, 5), (1, 1, 1, 5), (2, 2, 1, None), (3, 3, 1, 1)],
    )
    products = frame(spark, SCHEMAS["shop_products"], [(1, "Pen", "home", 0.1)])
    args = f"{tmp_path}/feed", orders, products, str(tmp_path)
    with crash_before_commit(table, after_commits=1):
        commands.city_sales(spark, *args)
    for _ in range(2):
        commands.city_sales(spark, *args)
    job = CitySales(spark, str(tmp_path))
    assert_rows(job.gold.read(), [(None, 2, 1, 1), ("Faro", 1, 1, None)])
    assert_rows(
        job.silver.read().select("order_id", "city"),
        [(1, None), (1, None), (2, "Faro")],
    )


def test_inferred_member_keeps_surrogate_key_when_customer_arrives(spark, tmp_path):
    first_run = utc("2026-01-01")
    second_run = utc("2026-02-01")
    batches = {
        first_run: {"customers": ["9,Ana,Faro"], "orders": ["1,9", "2,5", "3,x"]},
        second_run: {
            "customers": ["5,Bo,", "5,,Beja", "9,,"],
            "orders": ["4,5", "5,1"],
        },
    }
    for run_time, lines in batches.items():
        write_landing_files(tmp_path / "landing", f"{run_time.month}.csv", **lines)
        with crash_before_commit("fact_order"):
            commands.infer_customers(
                spark, f"{tmp_path}/landing", str(tmp_path), run_time
            )
        commands.infer_customers(spark, f"{tmp_path}/landing", str(tmp_path), run_time)
    job = InferredMembers(spark, str(tmp_path))
    assert_rows(
        job.dimension.read().drop("city"),
        [
            (1, 5, "Bo", False, first_run, second_run),
            (2, 9, None, False, first_run, first_run),
            (3, 1, None, True, second_run, None),
        ],
    )
    facts = job.facts.read().select("order_id", "customer_sk", "early")
    assert_rows(facts, [(1, 2, False), (2, 1, True), (4, 1, False), (5, 3, True)])
