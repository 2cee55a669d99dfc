"""Test helpers for building small DataFrames, comparing results and simulating job failures."""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery import files
from smeltery.sources.datasets import SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def frame(
    spark: SparkSession, schema: str, data: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing columns are null; dates and UTC timestamps may be ISO strings."""
    struct_type = StructType.fromDDL(schema)
    parsers = {"timestamp": utc, "date": date.fromisoformat}

    def parse_row(row: Sequence | Mapping) -> dict:
        record = row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        return {
            name: (
                parsers.get(struct_type[name].dataType.typeName(), str)(value)
                if isinstance(value, str)
                else value
            )
            for name, value in record.items()
        }

    return spark.createDataFrame(
        pa.Table.from_pylist(list(map(parse_row, data)), to_arrow_schema(struct_type)),
        struct_type,
    )


def write_tables(
    spark: SparkSession, output_dir: Path, tables: Mapping[str, Iterable]
) -> str:
    """Write input tables as Parquet and return their directory. Rows use the format accepted by ``frame``."""
    for name, data in tables.items():
        pq.write_table(
            frame(spark, SCHEMAS[name], data).toArrow(), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@contextmanager
def crash_before_commit(table_name: str, after_commits: int = 0) -> Iterator[None]:
    """Simulate a crash between writing a table's files and committing them, and assert that the block raises."""
    original_publish = files.publish_text
    allowed_commits = iter(range(after_commits))

    def publish_or_crash(spark: SparkSession, path: str, text: str) -> None:
        if f"/{table_name}/_commits/" in path and next(allowed_commits, None) is None:
            raise RuntimeError("simulated crash")
        original_publish(spark, path, text)

    with patch.object(files, "publish_text", publish_or_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    table = df.toArrow()
    utc_fields = [
        f.with_type(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(
        tuple(record.values())
        for record in records(df.select(*columns) if columns else df)
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert rows(df) == Counter(expected)


def by_key(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = [
        tuple(record.values())
        for record in records(df.select(key_column, value_column))
    ]
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows its jobs read across all file scans."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc._jsc.sc().statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).get().stageIds()
    }
    # Spark quickly evicts skipped stages from the status store.
    retained_stages = [
        stage for stage in stages if tracker.getStageInfo(stage).nonEmpty()
    ]
    return sum(
        store.lastStageAttempt(stage).inputRecords() for stage in retained_stages
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _stringify_lists(actual), _stringify_lists(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name].cast(actual[name].type)):
            for i, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _is_close(actual_value, expected_value), [
                    table.slice(i, 1).to_pylist() for table in (actual, expected)
                ]


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, re.sub(r"large_|, tz.*|\w+: | not null", "", str(field.type)))
        for field in table.schema
    ]


def _stringify_lists(table: pa.Table) -> pa.Table:
    """Convert nested columns to strings, since Arrow cannot sort by a list column."""
    columns = [
        list(map(repr, col.to_pylist())) if pa.types.is_nested(col.type) else col
        for col in table.columns
    ]
    return pa.table(columns, table.column_names)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected
