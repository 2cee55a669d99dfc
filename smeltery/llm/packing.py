"""Bin-pack document pieces into as few training sequences as possible, and report a lower bound on that number.

The pieces are hashed into partitions of bounded size, and each is packed with best-fit decreasing.
A partition that reaches its lower bound is optimal and is not processed again. Partitions with an
optimality gap are paired up, and the pieces of their underfilled sequences are repacked together.
"""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.names import quoted
from smeltery.llm.bins import best_fit_decreasing, bin_count_lower_bound
from smeltery.operators.keys import assign_surrogate_keys
from smeltery.operators.sizing import materialize
from smeltery.session import storage_settings

PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition_id",
    "partition_sequences",
    "partition_bound",
)

_PLACEMENT_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("row_id", "length", *PLACEMENT_COLUMNS)
)
# Materializing the pieces triggers tokenization, and both the JVM and Python hold copies of each batch of texts.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def pack(
    pieces: DataFrame,
    capacity: int = 4096,
    *,
    partition_pieces: int = 50_000,
    exchanges: int = 3,
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``, contiguous from 0.

    ``partition_sequences`` is the number of sequences used by the row's ``partition_id``, and
    ``partition_bound`` is a lower bound for any packing of its pieces. Partitions with an optimality
    gap are paired and repacked for up to ``exchanges`` rounds, as long as that saves sequences.

    Other columns are passed through, and duplicate rows are placed separately. A row whose length is
    null or outside 1 to ``capacity`` is not packed: its five placement columns are null.
    """
    passthrough = F.struct(*map(quoted, pieces.drop(*PLACEMENT_COLUMNS).columns)).alias(
        "carried"
    )
    with storage_settings(pieces.sparkSession, _SMALL_BATCH_CONF):
        materialized = materialize(
            pieces.select(
                F.monotonically_increasing_id().alias("row_id"), "length", passthrough
            )
        )
    valid_pieces = materialized.select("row_id", "length").filter(
        F.col("length").between(1, capacity)
    )
    num_partitions = max(math.ceil(valid_pieces.count() / partition_pieces), 1)
    partitioned = valid_pieces.withColumn(
        "partition_id", F.pmod(F.xxhash64("row_id"), F.lit(num_partitions))
    ).groupBy("partition_id")
    packed = materialize(
        partitioned.applyInPandas(
            lambda pdf: _with_partition_stats(_pack_rows(pdf, capacity), capacity),
            _PLACEMENT_SCHEMA,
        )
    )

    has_gap = F.col("partition_sequences") > F.col("partition_bound")
    optimal_dfs, previous_gap = [], math.inf
    for iteration in range(exchanges):
        suboptimal = summarize_partitions(packed).filter(has_gap)
        count, gap = suboptimal.agg(
            F.count("*"), F.sum(F.col("partition_sequences") - F.col("partition_bound"))
        ).first()
        if count < 2 or gap >= previous_gap:
            break
        optimal_dfs.append(packed.filter(~has_gap))
        paired = packed.join(
            _pair_partitions(suboptimal, iteration), "partition_id"
        ).groupBy("pair")
        packed = materialize(
            paired.applyInPandas(
                lambda pdf: _repack_pair(pdf, capacity), _PLACEMENT_SCHEMA
            )
        )
        previous_gap = gap
    placements = reduce(DataFrame.union, optimal_dfs, packed)
    return materialized.join(placements, "row_id", "left").select(
        "carried.*", *PLACEMENT_COLUMNS
    )


def summarize_partitions(packed: DataFrame) -> DataFrame:
    """Return one row per partition with its sequence count and lower bound."""
    return (
        packed.select("partition_id", "partition_sequences", "partition_bound")
        .dropna()
        .distinct()
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build training sequences (``ids``, ``doc_ids`` and ``offsets``) from packed ``tokenize_to_pieces`` output."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pair_partitions(partitions: DataFrame, seed: int) -> DataFrame:
    """Pair up partitions in a pseudorandom order determined by ``seed``."""
    hashed = partitions.select(
        "partition_id", F.xxhash64("partition_id", F.lit(seed)).alias("lot")
    )
    numbered = assign_surrogate_keys(hashed, ["lot", "partition_id"], "number")
    return numbered.select("partition_id", F.ceil(F.col("number") / 2).alias("pair"))


def _pack_rows(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack the rows. Each sequence uses its minimum ``row_id`` as its id, so ids are unique across partitions."""
    pdf = pdf.sort_values("row_id")
    bins, offsets = best_fit_decreasing(pdf["length"].to_numpy(), capacity)
    return pdf.assign(
        sequence_id=pdf["row_id"].groupby(bins).transform("min"), offset=offsets
    )


def _with_partition_stats(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    partitions = pdf.groupby("partition_id")
    return pdf.assign(
        partition_sequences=partitions["sequence_id"].transform("nunique"),
        partition_bound=partitions["length"].transform(
            lambda lengths: bin_count_lower_bound(lengths.to_numpy(), capacity)
        ),
    )


def _repack_pair(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack the underfilled sequences of two partitions together if that reduces the sequence count.

    Each new sequence is assigned to the partition of its minimum ``row_id``.
    """
    pdf = pdf.drop(columns="pair")
    is_underfilled = pdf.groupby("sequence_id")["length"].transform("sum") < capacity
    repacked = _pack_rows(pdf[is_underfilled], capacity)
    if (
        repacked["sequence_id"].nunique()
        >= pdf.loc[is_underfilled, "sequence_id"].nunique()
    ):
        return pdf
    repacked["partition_id"] = repacked.groupby("sequence_id")[
        "partition_id"
    ].transform("first")
    return _with_partition_stats(pd.concat([pdf[~is_underfilled], repacked]), capacity)
