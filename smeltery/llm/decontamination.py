"""Find benchmark items in documents, allowing for word substitutions, insertions and deletions.

An item with a maximum edit distance of k is split into k + 1 pieces. By the pigeonhole principle,
every occurrence contains at least one piece unchanged. Edit distance is computed only in windows
around these exact hits, and no occurrence within k edits is missed.

Items are broadcast to avoid shuffling the documents. A benchmark too large to broadcast is split
into batches, with one pass over the documents per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import parent_indices, concat_ranges, runs
from smeltery.llm.corpus import select_texts
from smeltery.llm.edit_distance import find_closest_match
from smeltery.llm.words import Words, chunk_slices, iter_chunks, ngram_hashes
from smeltery.operators.sizing import materialize

MAX_INDEX_BYTES = 16 * 2**20

_MATCH_SCHEMA = "doc_id bigint, item_id bigint, item_words bigint, distance bigint, start bigint, end bigint"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the closest occurrence for each matching (document, benchmark item) pair.

    ``distance`` is the word-level edit distance, at most ``error_rate`` times ``item_words``.
    Case and ASCII punctuation are ignored. ``start`` and ``end`` (exclusive) are code point offsets
    into the document. Texts and items with no words never match. Items are deduplicated, but
    duplicate documents are each reported.
    """
    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    indexes = _build_indexes(benchmark, error_rate, max_index_bytes)
    return reduce(
        DataFrame.union,
        [
            materialize(texts.mapInArrow(index.report, _MATCH_SCHEMA))
            for index in indexes
        ],
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop rows that ``find_benchmark_matches`` would match, leaving the rest unchanged."""
    for pass_idx, index in enumerate(
        _build_indexes(benchmark, error_rate, max_index_bytes)
    ):
        is_clean = F.arrow_udf(index.is_clean, "boolean")
        docs = (materialize(docs) if pass_idx else docs).filter(
            is_clean(F.make_valid_utf8("text"))
        )
    return docs


class Match(NamedTuple):
    """An occurrence of an item. ``text`` and ``item`` are indices; ``start`` and ``end`` are word offsets."""

    distance: int
    text: int
    item: int
    start: int
    end: int


class PieceIndex:
    """An inverted index of benchmark item pieces, keyed by hash."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, error_rate: float):
        words = Words.normalized(texts)
        self._item_ids = item_ids
        self._words = words.hashes()
        self._bounds = words.bounds
        self._sizes = words.counts
        self._budgets = np.floor(np.round(self._sizes * error_rate, 9)).astype(np.int64)
        num_pieces = np.minimum(self._budgets + 1, self._sizes)
        item_idx = parent_indices(num_pieces)
        piece_idx = concat_ranges(0, num_pieces)
        offsets, ends = (
            self._sizes[item_idx] * boundary // num_pieces[item_idx]
            for boundary in (piece_idx, piece_idx + 1)
        )
        self._lengths = set((ends - offsets).tolist())
        hashes = np.empty(len(item_idx), np.int64)
        for length, ngrams in self._grams(self._words):
            hashes[ends - offsets == length] = ngrams[
                (self._bounds[item_idx] + offsets)[ends - offsets == length]
            ]
        order = np.argsort(hashes)
        self._piece_items = item_idx[order]
        self._piece_offsets = offsets[order]
        self._first_pieces, self._piece_counts = runs(hashes[order])
        self._hashes = pd.Index(hashes[order][self._first_pieces])

    def matches(self, words: Words) -> list[Match]:
        """Return the closest occurrence for each matching (text, item) pair, breaking ties by earliest position."""
        hashes, best_matches = words.hashes(), {}
        for text_idx, item_idx, start, stop in self._suspect_stretches(words, hashes):
            pattern = self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]]
            if alignment := find_closest_match(
                pattern.tolist(), hashes[start:stop].tolist(), self._budgets[item_idx]
            ):
                match = Match(
                    alignment[0],
                    text_idx,
                    item_idx,
                    start + alignment[1],
                    start + alignment[2],
                )
                best_matches[text_idx, item_idx] = min(
                    match, best_matches.get((text_idx, item_idx), match)
                )
        return list(best_matches.values())

    def is_clean(self, texts: pa.Array) -> pa.Array:
        clean_mask = np.ones(len(texts), bool)
        for chunk_slice in chunk_slices(texts):
            clean_mask[chunk_slice][
                [
                    match.text
                    for match in self.matches(Words.normalized(texts[chunk_slice]))
                ]
            ] = False
        return pa.array(clean_mask)

    def report(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.normalized(chunk["text"])
            if matches := self.matches(words):
                match_cols = Match(*np.array(matches).T)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(match_cols.text),
                        "item_id": self._item_ids.take(match_cols.item),
                        "item_words": self._sizes[match_cols.item],
                        "distance": match_cols.distance,
                        "start": words.code_points(
                            match_cols.text, words.starts[match_cols.start]
                        ),
                        "end": words.code_points(
                            match_cols.text, words.ends[match_cols.end - 1]
                        ),
                    }
                )

    def _grams(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        ngrams_by_length = enumerate(
            ngram_hashes(hashes, max(self._lengths, default=1)), 1
        )
        return (
            (length, ngrams)
            for length, ngrams in ngrams_by_length
            if length in self._lengths
        )

    def _suspect_stretches(self, words: Words, hashes: np.ndarray) -> list[list[int]]:
        """Return candidate word windows around exact hits as ``[text_idx, item_idx, start, stop]``, merging overlaps."""
        windows = [np.empty((0, 4), np.int64)]
        for _, ngrams in self._grams(hashes):
            hash_idx = self._hashes.get_indexer(ngrams)
            positions = np.flatnonzero(hash_idx >= 0)
            counts = self._piece_counts[hash_idx[positions]]
            positions, piece_idx = np.repeat(positions, counts), concat_ranges(
                self._first_pieces[hash_idx[positions]], counts
            )
            text_idx = np.searchsorted(words.bounds, positions, "right") - 1
            item_idx = self._piece_items[piece_idx]
            aligned_start = positions - self._piece_offsets[piece_idx]
            start = np.maximum(
                aligned_start - self._budgets[item_idx], words.bounds[text_idx]
            )
            stop = np.minimum(
                aligned_start + self._sizes[item_idx] + self._budgets[item_idx],
                words.bounds[text_idx + 1],
            )
            windows.append(np.column_stack([text_idx, item_idx, start, stop]))
        merged: list[list[int]] = []
        for window in np.unique(np.concatenate(windows), axis=0).tolist():
            if merged and merged[-1][:2] == window[:2] and window[2] <= merged[-1][3]:
                merged[-1][3] = window[3]
            else:
                merged.append(window)
        return merged


def _build_indexes(
    benchmark: DataFrame, error_rate: float, max_bytes: int
) -> Iterator[PieceIndex]:
    """Yield at least one index, each with up to ``max_bytes`` of items. An oversized item gets its own index."""
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), "text")
        .dropna(subset="text")
        .distinct()
    )
    ids, texts, buffered_bytes = [], [], 0
    for item_id, text, size in items.withColumn(
        "size", F.octet_length("text") + 8
    ).toLocalIterator():
        if ids and buffered_bytes + size > max_bytes:
            yield PieceIndex(
                pa.array(ids, pa.int64()), pa.array(texts, pa.string()), error_rate
            )
            ids, texts, buffered_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        buffered_bytes += size
    yield PieceIndex(
        pa.array(ids, pa.int64()), pa.array(texts, pa.string()), error_rate
    )
