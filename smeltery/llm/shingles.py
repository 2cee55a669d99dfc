"""Convert documents to word shingle sets, keeping only shared shingles in ascending frequency order.

Nearly all shingles in a corpus occur once. To find the shared ones, shingles are hash-partitioned
into buckets of bounded size. They are shuffled as arrays, one per document chunk and bucket, which
costs little more than the eight bytes of each hash. Common shingles that would skew a bucket are
detected by sampling and stored with their documents instead. The sample only affects the order
within a set, and the join result does not depend on that order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    flatten_lists,
    list_sizes,
    parent_indices,
    concat_ranges,
    reduce_rows,
    runs,
)
from smeltery.llm.corpus import document_key, select_texts
from smeltery.llm.words import Words, iter_chunks, ngram_hashes, mix64
from smeltery.operators.sizing import materialize

SHINGLES_PER_BUCKET = 1_000_000
MAX_COMMON_SHINGLES = 2**20
SAMPLE_STRIDE = 128
MIN_COMMON_OCCURRENCES = 8

_POSTINGS_SCHEMA = "bucket bigint, shingles array<bigint>, sets array<bigint>"


class ShingledCorpus(NamedTuple):
    """``members`` has one row per document: its ``key``, and the ``set_id`` and ``size`` of its shingle set.

    ``sets`` has one row per distinct set with enough shared shingles to match another: ``set_id``,
    ``size``, its ``shared`` shingles in ascending frequency order, and its ``commonness``.
    """

    members: DataFrame
    sets: DataFrame


def shingle(docs: DataFrame, width: int, threshold: Fraction) -> ShingledCorpus:
    """Shingle all documents, pruning sets that share less than a ``threshold`` fraction of their shingles."""
    texts = select_texts(docs)
    sc = docs.sparkSession.sparkContext
    common = sc.broadcast(_estimate_common_shingles(texts, width))

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, sizes, set_ids = shingle_sets(chunk["text"], width)
            common_idx = common.value.index.get_indexer(shingles).astype(np.int32)
            common_per_doc = to_list_array(
                common_idx[common_idx >= 0],
                reduce_rows(np.add, (common_idx >= 0).astype(np.int64), sizes),
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "set_id": set_ids,
                    "size": sizes,
                    "common": common_per_doc,
                }
            )

    schema = "key struct<doc_id: bigint, text_hash: bigint>, set_id bigint, size bigint, common array<int>"
    members = materialize(
        texts.select(document_key().alias("key"), "text").mapInArrow(
            build_profiles, schema
        )
    )
    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        math.ceil(total_shingles / SHINGLES_PER_BUCKET), sc.defaultParallelism
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, sizes, set_ids = shingle_sets(chunk["text"], width)
            is_rare = common.value.index.get_indexer(shingles) < 0
            yield _partition_by_hash(
                num_buckets,
                "shingles",
                shingles=shingles[is_rare],
                sets=np.repeat(set_ids, sizes)[is_rare],
            )

    shared_postings = (
        texts.select("text")
        .mapInArrow(emit_postings, _POSTINGS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda postings: _find_shared_shingles(postings, num_buckets),
            f"{_POSTINGS_SCHEMA}, holders array<bigint>",
        )
    )
    sets = (
        members.filter(F.col("size") > 0)
        .select(
            "set_id",
            "size",
            "common",
            F.pmod("set_id", F.lit(num_buckets)).alias("bucket"),
        )
        .distinct()
        .groupBy("bucket")
        .cogroup(shared_postings.groupBy("bucket"))
        .applyInArrow(
            lambda profiles, postings: _sort_shared_shingles(
                profiles, postings, common.value, threshold
            ),
            "set_id bigint, size bigint, shared array<bigint>, commonness double",
        )
    )
    return ShingledCorpus(members.drop("common"), materialize(sets))


def shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as one flat array, the size of each set, and a hash of each set."""
    words = Words.lowered(texts)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    *_, ngrams = ngram_hashes(
        np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0), width
    )
    counts = np.maximum(words.counts + padding - width + 1, 0)
    shingles = mix64(
        ngrams[concat_ranges(sizes_to_offsets(words.counts + padding)[:-1], counts)]
    )
    for text_shingles in np.split(shingles, sizes_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    text_idx = parent_indices(counts)
    distinct_idx, _ = runs(shingles, text_idx)
    shingles = shingles[distinct_idx]
    sizes = np.bincount(text_idx[distinct_idx], minlength=len(texts))
    return shingles, sizes, mix64(reduce_rows(np.add, shingles, sizes))


def _estimate_common_shingles(texts: DataFrame, width: int) -> pd.Series:
    """Estimate document frequencies from a sample for up to ``MAX_COMMON_SHINGLES`` of the most common shingles."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch({"shingle": shingle_sets(chunk["text"], width)[0]})

    sample = (
        texts.select("text")
        .sample(1 / SAMPLE_STRIDE, seed=0)
        .mapInArrow(explode_shingles, "shingle bigint")
    )
    counts = (
        sample.groupBy("shingle")
        .count()
        .filter(F.col("count") >= MIN_COMMON_OCCURRENCES)
    )
    most_common = (
        counts.orderBy(F.desc("count"), "shingle").limit(MAX_COMMON_SHINGLES).toArrow()
    )
    return pd.Series(
        most_common["count"].to_numpy() * SAMPLE_STRIDE,
        most_common["shingle"].to_numpy(),
    )


def _partition_by_hash(
    num_buckets: int, by: str, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition ``columns`` on the hashes in column ``by``, returning one row of arrays per non-empty bucket."""
    bucket_ids = (columns[by] % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, sizes = runs(bucket_ids[order])
    list_columns = {
        name: to_list_array(column[order], sizes) for name, column in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), **list_columns}
    )


def _find_shared_shingles(postings: pa.Table, num_buckets: int) -> pa.Table:
    """Return a bucket's shingles that occur in multiple sets, with their frequencies, repartitioned by set id."""
    shingles = flatten_lists(postings["shingles"])
    set_ids = flatten_lists(postings["sets"])
    indices = np.argsort(shingles)
    _, run_lengths = runs(shingles[indices])
    indices = indices[np.repeat(run_lengths > 1, run_lengths)]
    # Duplicate documents emit the same postings, so deduplicate to count each set once.
    indices = indices[np.lexsort((set_ids[indices], shingles[indices]))]
    indices = indices[runs(shingles[indices], set_ids[indices])[0]]
    _, run_lengths = runs(shingles[indices])
    frequencies = np.repeat(run_lengths, run_lengths)
    indices = indices[frequencies > 1]
    frequencies = frequencies[frequencies > 1]
    return pa.table(
        _partition_by_hash(
            num_buckets,
            "sets",
            shingles=shingles[indices],
            sets=set_ids[indices],
            holders=frequencies,
        )
    )


def _sort_shared_shingles(
    profiles: pa.Table, postings: pa.Table, common: pd.Series, threshold: Fraction
) -> pa.Table:
    """Collect the shared shingles of each set in a bucket, drop sets below ``threshold``, and sort by frequency."""
    set_ids = profiles["set_id"].to_numpy()
    sizes = profiles["size"].to_numpy()
    common_idx = flatten_lists(profiles["common"])
    set_idx = np.append(
        pd.Index(set_ids).get_indexer(flatten_lists(postings["sets"])),
        parent_indices(list_sizes(profiles["common"])),
    )
    shingles = np.append(
        flatten_lists(postings["shingles"]), common.index.to_numpy()[common_idx]
    )
    frequencies = np.append(
        flatten_lists(postings["holders"]), common.to_numpy()[common_idx]
    )
    shared_counts = np.bincount(set_idx, minlength=len(set_ids))
    is_candidate = shared_counts * threshold.denominator >= sizes * threshold.numerator
    indices = np.flatnonzero(is_candidate[set_idx])
    indices = indices[
        np.lexsort((shingles[indices], frequencies[indices], set_idx[indices]))
    ]
    return pa.table(
        {
            "set_id": set_ids[is_candidate],
            "size": sizes[is_candidate],
            "shared": to_list_array(shingles[indices], shared_counts[is_candidate]),
            "commonness": reduce_rows(
                np.add, np.log(frequencies[indices]), shared_counts[is_candidate]
            )
            / sizes[is_candidate],
        }
    )
