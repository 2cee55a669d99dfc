"""Cluster rows into files to enable data skipping with Parquet min/max statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.cuts import Cuts
from smeltery.operators.sizing import SAMPLES_PER_SLICE, sample_rows, shuffle_partitions

CELLS_PER_FILE = 16
MAX_RANK_BITS = 12
ID_RANGES = 32


def stored_row_id() -> Column:
    """Return an ID for rows read directly from Parquet that is stable across reads and distinguishes exact duplicates."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def cluster(
    rows: DataFrame,
    columns: Sequence[str],
    files: int | None = None,
    tiebreak: Column | None = None,
) -> DataFrame:
    """Range-partition and sort rows for writing, using ``columns`` in the given order.

    Rows with equal values are split by ``tiebreak`` (a hash of the row by default) to balance file
    sizes. If ``files`` is omitted, Spark chooses the file count from the data size.
    """
    salted_df = rows.withColumn(
        "_tiebreak", F.hash(*(rows.columns if tiebreak is None else [tiebreak]))
    )
    range_cols = [*columns, "_tiebreak"]
    partitioned_df = (
        salted_df.repartitionByRange(files, *range_cols)
        if files
        else salted_df.repartitionByRange(*range_cols)
    )
    return partitioned_df.drop("_tiebreak").sortWithinPartitions(*columns)


def z_order(
    rows: DataFrame,
    columns: Sequence[str],
    files: int | None = None,
    tiebreak: Column | None = None,
) -> DataFrame:
    """Cluster rows along a Z-order curve, so that each file covers a narrow range of every column.

    The curve is built from quantile ranks rather than raw values, so it works for any sortable type
    and is robust to skew and outliers.
    """
    if len(columns) == 1:
        return cluster(rows, columns, files, tiebreak)
    cell_count = CELLS_PER_FILE * (files or shuffle_partitions(rows.sparkSession))
    rank_bits = min(
        math.ceil(math.log2(cell_count) / len(columns)),
        MAX_RANK_BITS,
        63 // len(columns),
    )
    sample_df = sample_rows(rows.select(*columns), SAMPLES_PER_SLICE * 2**rank_bits)

    ranked_df = rows.withColumn(
        "_row", F.xxhash64(*rows.columns) if tiebreak is None else tiebreak
    )
    for col_index, name in enumerate(columns):
        quantiles = Cuts.at(sample_df.select(name)).quantiles(2**rank_bits)
        ranked_df = quantiles.with_rank(ranked_df, f"_rank_{col_index}", F.struct(name))
    interleave_expr = " + ".join(
        f"shiftleft(bigint(getbit(_rank_{col_index}, {bit})), {bit * len(columns) + col_index})"
        for col_index in range(len(columns))
        for bit in range(rank_bits)
    )
    z_values_df = ranked_df.select(
        *rows.columns, "_row", F.expr(interleave_expr).alias("_z")
    )
    return cluster(z_values_df, ["_z"], files, F.col("_row")).select(*rows.columns)


def file_number() -> Column:
    """Return each row's part-file number, for data produced by a single write."""
    return F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")


def id_range_filter(ids_df: DataFrame) -> Column:
    """Build a range predicate for file skipping that covers every integer ID in a single-column DataFrame."""
    (id_col,) = ids_df.columns
    min_id, max_id = ids_df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.shiftright(
        F.col(id_col).cast("bigint"), ((max_id - min_id) // ID_RANGES).bit_length()
    )
    ranges = ids_df.dropna().groupBy(bucket).agg(F.min(id_col), F.max(id_col)).collect()
    return reduce(or_, [F.col(id_col).between(low, high) for _, low, high in ranges])
