"""Read CSV files by header name, allowing headers to differ between files."""

from __future__ import annotations

import csv
import re
from collections.abc import Callable, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.cells import compatible_types, narrowest_type, parse_cell
from smeltery.functions.names import quoted
from smeltery.operators.joins import skew_join
from smeltery.sources.landing import (
    CSV_DIALECT,
    TEXT_READ_OPTIONS,
    with_file_name,
    strip_trailing_carriage_return,
)

HeaderMapper = Callable[[str], str]


def read_by_header(
    spark: SparkSession, paths: Sequence[str], mapper: HeaderMapper = str
) -> DataFrame:
    """Read CSV files or folders into ``file_name`` and a ``cells`` struct with one string field per column.

    ``mapper`` converts a header cell to a column name; an empty name skips the column. Names are
    case-insensitive, and the leftmost column is used if a file repeats a name. Empty and missing
    cells are null. All files are read in one scan, regardless of the number of distinct headers.
    """
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    headers = {
        path: [mapper(cell) for cell in cells]
        for path, cells in _read_headers(spark, escaped_paths).items()
    }
    names: dict[str, str] = {}
    for name in filter(None, chain.from_iterable(headers.values())):
        names.setdefault(name.lower(), name)
    lowercase_headers = [
        [name.lower() for name in header] for header in headers.values()
    ]
    positions = [
        [header.index(name) if name in header else None for name in names]
        for header in lowercase_headers
    ]
    layout_schema = pa.schema({"path": pa.string(), "positions": pa.list_(pa.int32())})
    layouts_df = spark.createDataFrame(
        pa.table([list(headers), positions], schema=layout_schema)
    )

    raw_cols = [
        f"cell_{index}" for index in range(max([1, *map(len, headers.values())]))
    ]
    reader = spark.read.schema(", ".join(f"{column} string" for column in raw_cols))
    lines = with_file_name(
        reader.options(header=True, **CSV_DIALECT, **TEXT_READ_OPTIONS).csv(
            escaped_paths
        )
    )
    lines = strip_trailing_carriage_return(
        lines.withColumn("path", F.col("_metadata.file_path")), raw_cols
    )
    joined_df = skew_join(
        lines.select("file_name", "path", F.array(*raw_cols).alias("line")),
        layouts_df,
        ["path"],
    )
    cells = [
        F.get("line", F.col("positions")[index]).alias(name)
        for index, name in enumerate(names.values())
    ]
    return joined_df.select("file_name", F.struct(*cells).alias("cells"))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all of its values."""
    cells = [F.col(quoted(name)) for name in df.columns]
    types_df = df.agg(
        *[
            narrowest_type(F.bit_and(F.when(cell.isNotNull(), compatible_types(cell))))
            for cell in cells
        ]
    )
    return df.select(*map(parse_cell, cells, types_df.first())).toDF(*df.columns)


def _read_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """Parse each file's first non-blank line as its header. Like the file listing, headers are held on the driver."""
    lines = (
        spark.read.options(**TEXT_READ_OPTIONS)
        .text(paths)
        .filter("_metadata.file_block_start = 0")
    )
    indexed_df = lines.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    headers_df = (
        indexed_df.filter(F.col("value").rlike(r"[^\x00- ]"))
        .groupBy("file_path")
        .agg(F.min_by("value", "place"))
    )
    dialect = {
        "delimiter": CSV_DIALECT["sep"],
        "quotechar": CSV_DIALECT["quote"],
        "escapechar": CSV_DIALECT["escape"],
    }
    headers = {
        path: re.sub("[\ufeff\r]", "", line)
        for path, line in sorted(headers_df.collect())
    }
    return {
        path: next(csv.reader([header], **dialect)) for path, header in headers.items()
    }
