"""Tests for merges that rewrite only the affected partitions."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from smeltery import files
from smeltery.sources.partitioned import PartitionedTable
from smeltery.sources.table import Table
from tests.support import assert_rows, frame

SCHEMA = "id bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable.by_key(spark, str(tmp_path), SCHEMA, "id")
    table.merge(frame(spark, SCHEMA, [(key, "old") for key in range(100)]), ["id"], 0)
    return table


def live_files(table):
    return set(table.read().inputFiles())


def test_live_files_match_expected_rows_after_upserts_and_deletes(spark, tmp_path):
    table, expected = PartitionedTable.by_key(spark, str(tmp_path), SCHEMA, "id"), {}
    batches = [
        {1: "z", 2: "z", None: "z"},
        {1: "a", 2: "gone"},
        {3: None, 4: "gone"},
        {},
        {2: "back", None: "gone"},
    ]
    for batch_id, batch in enumerate(batches):
        changes_df = frame(spark, "id int, value string", batch.items())
        table.merge(changes_df, ["id"], batch_id, deleted=F.col("value") == "gone")
        expected = {
            key: value
            for key, value in {**expected, **batch}.items()
            if value != "gone"
        }
        assert_rows(spark.read.parquet(*live_files(table)), expected.items())


def test_single_key_upsert_rewrites_one_file_regardless_of_shuffle_partitions(
    spark, table
):
    files_before = live_files(table)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    PartitionedTable.by_key(session, table.path, SCHEMA, "id").merge(
        frame(session, SCHEMA, [(7, "new")]), ["id"], 1
    )
    assert len(files_before - live_files(table)) == 1 < len(files_before)
    assert_rows(
        table.read(), [(key, "new" if key == 7 else "old") for key in range(100)]
    )


def test_rearrange_preserves_bucket_assignment(spark, table):
    Table(spark, table.path).rearrange(lambda df: df.repartition(2))
    table.merge(frame(spark, SCHEMA, [(7, "new")]), ["id"], 1)
    assert_rows(
        Table(spark, table.path).read().filter("id IN (7, 8)"), [(7, "new"), (8, "old")]
    )


def test_cleanup_removes_only_folders_owned_by_this_process(spark, table, tmp_path):
    unowned_dir = tmp_path / "write=0-earlier"
    unowned_dir.mkdir()
    table.merge(frame(spark, SCHEMA, [(7, "new")]), ["id"], 1)
    assert sorted(
        files.remove_if_owned(spark, folder) for folder in table.obsolete_folders()
    ) == [False, True]
    assert not files.remove_if_owned(spark, table.path)
    assert (
        list(map(Path, table.obsolete_folders())) == [unowned_dir]
        and table.read().count() == 100
    )
