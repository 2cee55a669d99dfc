"""Tests for header-based CSV parsing. The malformed lines are synthetic."""

from smeltery.plans.sales.header_loads import EvolvingBronze, load_inferred
from smeltery.sources.headers import read_by_header
from smeltery.streaming.runner import catch_up
from tests.support import assert_rows, crash_before_commit, records


def test_each_file_uses_its_own_header_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbfid,"x, y",,ID\r\n' + b"1,one,unnamed,second\r\n" * 50
    )
    (tmp_path / "b [2].csv").write_text("\nnew,Id\n\n two ,2,extra\nshort\n")
    parsed_df = read_by_header(
        session, [str(path) for path in tmp_path.iterdir()]
    ).select("file_name", "cells.*")
    assert parsed_df.columns == ["file_name", "id", "x, y", "new"]
    second_file_rows = [
        ("b [2].csv", "2", None, " two "),
        ("b [2].csv", None, None, "short"),
    ]
    assert_rows(parsed_df, [("a.csv", "1", "one", None)] * 50 + second_file_rows)


def test_single_new_value_widens_inferred_column_type(spark, tmp_path):
    folder = tmp_path / "landing" / "things"
    folder.mkdir(parents=True)
    types_by_line = {
        "1,1,2026-01-01,1,": ["int", "int", "date", "int", "string"],
        "3000000000,1.5,2026-01-01 10:00:00, 1,": [
            "bigint",
            "double",
            "timestamp",
            "string",
            "string",
        ],
    }
    for count, (line, expected_types) in enumerate(types_by_line.items(), 1):
        (folder / f"{count}.csv").write_text(f"a,b,c,d,e.f\n{line}\n")
        loaded_df = load_inferred(spark, str(folder.parent), f"{tmp_path}/bronze")[
            "things"
        ].read()
        assert [
            data_type for _, data_type in loaded_df.dtypes
        ] == expected_types and loaded_df.count() == count


def test_schema_evolution_is_additive_and_files_load_exactly_once(spark, tmp_path):
    def run_ingest():
        job = EvolvingBronze(spark, f"{tmp_path}/bronze", "id bigint", {"key": "id"})
        catch_up(spark, job.writer(f"{tmp_path}/landing"))
        return job.table.read()

    (tmp_path / "landing").mkdir()
    for name, content in {"a": "id,Old\n1,x", "b": " New ,KEY\ny, 2 "}.items():
        (tmp_path / "landing" / name).write_text(content)
        with crash_before_commit("bronze", after_commits=name == "a"):
            run_ingest()
        run_ingest()
    assert records(run_ingest().sort("id")) == [
        {"file_name": "a", "id": 1, "old": "x", "new": None},
        {"file_name": "b", "id": 2, "old": None, "new": "y"},
    ]
