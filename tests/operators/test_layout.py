"""Test that clustering preserves all rows and produces balanced files with narrow min/max ranges."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise
from statistics import mean

import pyarrow.parquet as pq
import pytest

from smeltery.operators.layout import cluster, file_number, stored_row_id, z_order
from smeltery.plans.customers.upkeep import dim_customer_cluster
from smeltery.plans.sales.clustering import (
    orders_cluster_by_customer,
    orders_cluster_by_product_and_date,
)
from smeltery.sources.datasets import load
from smeltery.sources.table import Table, stored
from tests.support import records, rows


def collect_and_validate_files(clustered_df, original_df, num_files):
    """Return each file's rows in file order, asserting that no rows are lost and no file is oversized."""
    assert rows(clustered_df.drop("file_no")) == rows(original_df)
    files = defaultdict(list)
    for record in records(clustered_df):
        files[record["file_no"]].append(record)
    assert set(files) <= set(range(num_files))
    assert (
        max(map(len, files.values())) <= 2 * sum(map(len, files.values())) / num_files
    )
    return [files[file_no] for file_no in sorted(files)]


def mean_range_coverage(files, column):
    """Return the mean fraction of all rows that fall strictly within a file's min/max range for the column."""
    values_per_file = [
        [row[column] for row in file if row[column] is not None] for file in files
    ]
    all_values = sorted(value for values in values_per_file for value in values)
    in_range_counts = [
        (
            bisect_left(all_values, max(values)) - bisect_right(all_values, min(values))
            if values
            else 0
        )
        for values in values_per_file
    ]
    return mean(max(count, 0) for count in in_range_counts) / sum(map(len, files))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_orders_are_sorted_by_customer_within_and_across_files(spark, data_dir):
    files = collect_and_validate_files(
        orders_cluster_by_customer(spark, data_dir),
        load(spark, data_dir, "shop_orders"),
        32,
    )
    sort_keys = [
        (row["customer_id"] is not None, row["customer_id"] or 0)
        for file in files
        for row in file
    ]
    assert all(previous <= current for previous, current in pairwise(sort_keys))


def test_orders_are_clustered_by_product_and_date(spark, data_dir):
    files = collect_and_validate_files(
        orders_cluster_by_product_and_date(spark, data_dir),
        load(spark, data_dir, "shop_orders"),
        64,
    )
    assert mean_range_coverage(files, "product_id") <= 0.3
    assert mean_range_coverage(files, "order_date") <= 0.3


def test_dimension_is_clustered_by_customer_id_and_current_flag(spark, data_dir):
    files = collect_and_validate_files(
        dim_customer_cluster(spark, data_dir),
        load(spark, data_dir, "stored_dim_customer"),
        16,
    )
    assert sum(len({row["is_current"] for row in file}) > 1 for file in files) <= 1
    assert mean_range_coverage(files, "customer_id") <= 0.25


@pytest.mark.parametrize("layout", [cluster, z_order])
def test_exact_duplicates_are_split_across_files(spark, layout):
    original_df = stored(
        spark.range(6000).selectExpr(
            "if(id % 3 = 0, 0, id) AS a", "string(a % 7) AS b"
        ),
        "original",
    )
    clustered_df = stored(
        layout(original_df, ["a", "b"], 16, stored_row_id()), "clustered"
    )
    collect_and_validate_files(
        clustered_df.withColumn("file_no", file_number()), original_df, 16
    )


def test_timestamps_have_parquet_statistics_with_default_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    config_key = "spark.sql.parquet.outputTimestampType"
    session.conf.unset(config_key)
    Table(session, str(tmp_path)).replace(
        session.range(5, numPartitions=1).selectExpr("timestamp_seconds(id) AS time")
    )
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max
    assert session.conf.get(config_key, None) is None
