"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from smeltery.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_rows,
)
from smeltery.llm.corpus import select_texts
from smeltery.llm.words import Words, iter_chunks

REMEMBERED_TOKENS = 6_000_000
WORDS_PER_LINE = 64
TEXTS_PER_CALL = 256

_SPACING_PROBE = " It's 12  o'clock.\n\tNext (line), café "


def tokenize_to_pieces(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and its token ``ids``.

    Each text is encoded with the given ``tokenizers`` file and terminated with ``end_id``; a null or
    empty text yields only that id. Only documents longer than ``capacity`` are split, into full pieces
    and a remainder. ``ids`` holds little-endian unsigned 32-bit integers. Duplicate rows produce
    duplicate pieces.
    """
    # Workers keep broadcast values between tasks, so storing the encoder here preserves its word cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
            ids, counts = broadcast.value["encoder"].encode(chunk["text"])
            yield _split_into_pieces(
                chunk["doc_id"],
                np.insert(ids, sizes_to_offsets(counts)[1:], end_id),
                counts + 1,
                capacity,
            )

    return select_texts(docs).mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class Encoder:
    """A tokenizer wrapper that caches token ids per word, provided the tokenizer ignores whitespace between words."""

    def __init__(self, definition: str):
        # Spark already runs one task per core. A thread pool in each would hold a heap and a word cache per thread.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        strips_whitespace = any(
            token.lstrip or token.rstrip
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        full_text_ids, per_word_ids = (
            self._call(texts)[0] for texts in ([_SPACING_PROBE], _SPACING_PROBE.split())
        )
        self._by_word = (
            np.array_equal(full_text_ids, per_word_ids) and not strips_whitespace
        )
        if self._by_word:
            # A separator token lets us encode many words as one text, which is faster, and split the ids afterwards.
            self._tokenizer.add_special_tokens([" "])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and the token count of each text."""
        if not self._by_word:
            return self._call(texts.fill_null("").to_pylist())
        if len(self._ids) > REMEMBERED_TOKENS:
            self._forget()
        words = Words(texts)
        codes, unique_hashes = pd.factorize(words.hashes(), sort=True)
        occurrence_idx = np.empty(len(unique_hashes), np.int64)
        occurrence_idx[codes] = np.arange(len(codes))
        is_uncached = np.searchsorted(self._words, unique_hashes) == np.searchsorted(
            self._words, unique_hashes, "right"
        )
        self._learn(
            unique_hashes[is_uncached], words.spellings(occurrence_idx[is_uncached])
        )
        cache_idx = np.searchsorted(self._words, unique_hashes)
        starts = self._starts[cache_idx][codes]
        sizes = self._sizes[cache_idx][codes]
        return self._ids[concat_ranges(starts, sizes)], reduce_rows(
            np.add, sizes, words.counts
        )

    def _learn(self, word_hashes: np.ndarray, words: list[str]) -> None:
        line_starts = range(0, len(words), WORDS_PER_LINE)
        delimited_ids, _ = self._call(
            [
                " ".join(words[start : start + WORDS_PER_LINE]) + " "
                for start in line_starts
            ]
        )
        is_space = delimited_ids == self._tokenizer.token_to_id(" ")
        ids = delimited_ids[~is_space]
        sizes = np.diff(np.flatnonzero(is_space), prepend=-1) - 1
        insert_idx = np.searchsorted(self._words, word_hashes)
        self._words = np.insert(self._words, insert_idx, word_hashes)
        self._starts = np.insert(
            self._starts, insert_idx, len(self._ids) + sizes_to_offsets(sizes)[:-1]
        )
        self._sizes = np.insert(self._sizes, insert_idx, sizes)
        self._ids = np.append(self._ids, ids)

    def _forget(self) -> None:
        self._words, self._ids = np.empty(0, np.int64), np.empty(0, "<u4")
        self._starts, self._sizes = np.empty(0, np.int32), np.empty(0, np.int32)

    def _call(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            texts[start : start + TEXTS_PER_CALL]
            for start in range(0, len(texts), TEXTS_PER_CALL)
        )
        ids = [
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int32
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-counts // capacity)
    doc_idx = parent_indices(pieces_per_doc)
    piece_idx = concat_ranges(0, pieces_per_doc)
    lengths = np.minimum(counts[doc_idx] - piece_idx * capacity, capacity)
    offsets = (sizes_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(piece_idx),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            ),
        }
    )
