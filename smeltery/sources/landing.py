"""Batch and streaming readers for CSV, JSON Lines and Parquet files in landing folders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from smeltery.functions.cells import parse_cell

CSV_DIALECT = {"sep": ",", "quote": '"', "escape": "\\"}
# Split a file backlog into micro-batches small enough for a cluster to cache. Batch readers ignore these limits.
TEXT_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "lineSep": "\n",
    "maxBytesPerTrigger": 512 * 2**30,
}
PARQUET_BATCH_BYTES = 64 * 2**30

Reader = DataFrameReader | DataStreamReader


def read_csv(reader: Reader, folder: str, schema: str) -> DataFrame:
    """Read the CSV files under ``folder`` into ``file_name``, the declared columns and a ``malformed`` flag.

    ``reader`` is ``spark.read`` or ``spark.readStream``. Cells are matched by position. A missing or
    unparsable cell becomes null without affecting the others, and its row is flagged ``malformed``,
    as are rows with extra cells. An explicit schema avoids the schema inference pass and prevents
    one bad value from turning a whole column into strings.
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    raw_df = (
        reader.schema(
            ", ".join(f"`{name}` string" for name in [*types, "_ragged_line"])
        )
        .options(
            header=True,
            columnNameOfCorruptRecord="_ragged_line",
            **CSV_DIALECT,
            **TEXT_READ_OPTIONS,
        )
        .csv(folder)
    )
    parsed_df = strip_trailing_carriage_return(
        with_file_name(raw_df), list(types)
    ).select(
        "file_name",
        F.struct(*raw_df.columns).alias("_cells"),
        *[
            parse_cell(F.col(name), data_type).alias(name)
            for name, data_type in types.items()
        ],
    )
    unparsable = [
        F.col(name).isNull() & (F.trim(F.col("_cells")[name]) != "") for name in types
    ]
    is_malformed = reduce(or_, unparsable, F.col("_cells._ragged_line").isNotNull())
    return parsed_df.select(
        "file_name", *types, is_malformed.eqNullSafe(True).alias("malformed")
    )


def read_lines(reader: Reader, folder: str) -> DataFrame:
    """Read the non-blank lines of the files under ``folder`` into ``file_name`` and ``line``."""
    lines = reader.options(**TEXT_READ_OPTIONS).text(folder)
    nonblank_df = lines.filter(F.col("value").rlike(r"\S"))
    return strip_trailing_carriage_return(
        with_file_name(nonblank_df), ["value"]
    ).selectExpr("file_name", "value AS line")


def read_parquet(
    reader: Reader,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = PARQUET_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files under ``folder``. Streams read up to ``batch_bytes`` per trigger, oldest files first."""
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        reader.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(folder)
    )


def strip_trailing_carriage_return(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip the CR of a CRLF line ending from each row's last non-null value in ``columns``. Other CRs are kept."""

    def strip_column(index: int) -> Column:
        cell = F.col(columns[index])
        next_non_null = F.coalesce(*columns[index + 1 :], F.lit(None))
        stripped = F.nullif(F.left(cell, F.length(cell) - 1), F.lit(""))
        return F.when(cell.endswith("\r") & next_non_null.isNull(), stripped).otherwise(
            cell
        )

    return df.withColumns(
        {name: strip_column(index) for index, name in enumerate(columns)}
    )


def with_file_name(df: DataFrame) -> DataFrame:
    """Add each row's source file name. Large files may arrive in chunks, as ``file_name=<name>/<chunk>/<any file>``."""
    path_suffix = F.col("_path_end")
    name = F.col("file_name")
    is_chunk = path_suffix.startswith("file_name=")
    original_name = F.substring_index(F.substring_index(path_suffix, "/", 1), "=", -1)
    # Paths are URI-encoded and Spark also escapes partition values, so those must be decoded twice.
    decoded_name = _percent_decode(
        F.when(is_chunk, _percent_decode(name)).otherwise(name)
    )
    return (
        df.withColumn("_path_end", F.substring_index("_metadata.file_path", "/", -3))
        .withColumn(
            "file_name",
            F.when(is_chunk, original_name).otherwise(F.col("_metadata.file_name")),
        )
        .withColumn(
            "file_name", F.when(name.contains("%"), decoded_name).otherwise(name)
        )
        .drop("_path_end")
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
