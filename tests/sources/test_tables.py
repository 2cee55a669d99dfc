"""Tests for atomic, idempotent table writes."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from smeltery.files import create_temp_folder, temporary_scratch
from smeltery.operators.sizing import materialize, materialize_if_needed
from smeltery.session import run_concurrently
from smeltery.sources.table import Table, add_to_totals
from tests.support import assert_rows, crash_before_commit, frame


def numbers(*values):
    return [(value,) for value in values]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/numbers", "id bigint")


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, table):
    assert not table.exists() and table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path).read()
    table.create()
    assert Table(spark, table.path).read().dtypes == [("id", "bigint")]


def test_create_does_not_overwrite_existing_table(spark, table):
    table.create(spark.range(1))
    table.create(spark.range(5))
    assert_rows(table.read(), numbers(0))


def test_self_overwrite_preserves_snapshot_for_existing_readers(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert_rows(table.read(), numbers(10, 11))
    assert_rows(snapshot_df, numbers(0, 1))


def test_append_enforces_stored_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    table.append(frame(spark, "note string, id int", [("unused", None)]))
    with pytest.raises(PySparkException, match="UNRESOLVED_COLUMN"):
        table.append(spark.range(1).toDF("other"))
    assert_rows(table.read(), numbers(0, None))


def test_append_skips_already_committed_position(spark, table):
    for position in (0, 0, 1, 2, 1):
        Table(spark, table.path).append(
            spark.range(position, position + 1), position=position
        )
    assert_rows(table.read(), numbers(0, 1, 2))
    assert_rows(table.added_at(1), numbers(1))
    assert_rows(table.kept_at(1), numbers(0))


def test_failed_writes_commit_no_rows_and_are_reported_as_obsolete(spark, table):
    table.append(spark.range(1))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(100).selectExpr("1 div (id - 99) AS id"))
    with crash_before_commit("numbers"):
        table.append(spark.range(1, 2), position=1)
    assert_rows(table.read(), numbers(0))
    table.append(spark.range(1, 2), position=1)
    assert_rows(table.read(), numbers(0, 1))
    live_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    written_dirs = {folder.name for folder in Path(table.path).glob("write=*")}
    assert (
        {Path(folder).name for folder in table.obsolete_folders()}
        == written_dirs - live_dirs
        != set()
    )


def test_concurrent_write_conflict_fails_without_data_loss(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(
            spark.range(5), gate=lambda: Table(spark, table.path).append(spark.range(1))
        )
    assert_rows(table.read(), numbers(0))


def test_partition_overwrite_preserves_files_in_other_partitions(spark, tmp_path):
    schema = "id int, live boolean"
    table = Table(spark, str(tmp_path), schema, partition_by="live")
    table.replace(frame(spark, schema, [(1, False), (2, True)]))
    history_files = {file for file in table.read().inputFiles() if "live=false" in file}
    table.replace_partitions(["true"], frame(spark, schema, [(2, False), (3, True)]))
    assert_rows(table.read(), [(1, False), (2, False), (3, True)])
    assert history_files and history_files < set(table.read().inputFiles())


def test_totals_accumulate_and_all_null_groups_stay_null(spark, tmp_path):
    schema = "key string, amount double"
    totals = Table(spark, str(tmp_path), schema)
    for position in (0, 1, 1):
        add_to_totals(
            totals,
            frame(spark, schema, [("a", 1.5), ("a", None), (None, None)]),
            ["key"],
            position,
        )
    assert_rows(totals.read(), [("a", 3.0), (None, None)])


def test_materialization_uses_checkpoint_dir_and_skips_redundant_writes(large):
    materialized_df = materialize(large.range(3))
    assert all(
        large.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert (
        sorted(
            materialize_if_needed(
                materialized_df.filter("id > 0").select("id")
            ).inputFiles()
        )
        == sorted(materialized_df.inputFiles())
        != []
    )
    assert set(
        materialize_if_needed(materialized_df.distinct()).inputFiles()
    ).isdisjoint(materialized_df.inputFiles())


def test_temporary_scratch_removes_only_folders_created_in_scope(spark):
    dir_before = create_temp_folder(spark, "before")
    with pytest.raises(KeyError), temporary_scratch():
        scoped_dirs = [
            create_temp_folder(spark, "inside"),
            *run_concurrently(spark, lambda: create_temp_folder(spark, "thread")),
        ]
        raise KeyError
    dir_after = create_temp_folder(spark, "after")
    assert [
        Path(folder).exists() for folder in (dir_before, *scoped_dirs, dir_after)
    ] == [True, False, False, True]


def test_temp_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_temp_folder(cluster_session, "frame")
