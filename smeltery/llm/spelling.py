"""Hashed subword features, which let related and out-of-vocabulary words share embeddings."""

from __future__ import annotations

import numpy as np

from smeltery.llm.arrays import sizes_to_offsets, concat_ranges, reduce_rows
from smeltery.llm.words import mix64

TABLE_BITS = 18
TABLE_ROWS = 2**TABLE_BITS
STEM_BYTES = (4, 5, 6, 7)


class SubwordFeatures:
    """Embedding table indices for a batch of words. ``rows`` is a flat array with ``counts`` entries per word."""

    def __init__(self, rows: np.ndarray, counts: np.ndarray):
        self.rows = rows
        self.counts = counts
        self._starts = sizes_to_offsets(counts)[:-1]

    def of(self, word_idx: np.ndarray) -> SubwordFeatures:
        return SubwordFeatures(
            self.rows[concat_ranges(self._starts[word_idx], self.counts[word_idx])],
            self.counts[word_idx],
        )

    def mean(self, table: np.ndarray) -> np.ndarray:
        """Return the mean of each word's subword embeddings."""
        return reduce_rows(np.add, table.take(self.rows, 0), self.counts) / self.counts[
            :, None
        ].astype(table.dtype)

    def descend(self, table: np.ndarray, gradients: np.ndarray) -> None:
        """Update ``table`` in place by gradient descent, given gradients with respect to each word's ``mean``."""
        subword_grads = gradients / self.counts[:, None].astype(table.dtype)
        np.subtract.at(table, self.rows, np.repeat(subword_grads, self.counts, axis=0))


def hash_char_ngrams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> SubwordFeatures:
    """Hash the byte 4-grams of each word, after padding the word with a space on both sides."""
    padded = data.copy()
    padded[starts - 1] = padded[ends] = ord(" ")
    counts = np.maximum(ends - starts - 1, 1)
    ngrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)[
        concat_ranges(starts - 1, counts)
    ]
    # A one-byte word is only three bytes long with padding, so mask out the fourth.
    ngrams[sizes_to_offsets(counts)[:-1][ends - starts == 1]] &= 0xFFFFFF
    return SubwordFeatures(ngrams * np.uint32(0x9E3779B1) >> 32 - TABLE_BITS, counts)


def hash_stems(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> SubwordFeatures:
    """Hash the prefixes of each word, which it shares with its inflected and derived forms."""
    leading_bytes = np.ndarray(len(data) - 7, "<i8", data, strides=1)[starts]
    prefixes = (
        leading_bytes[:, None]
        & (1 << 8 * np.minimum.outer(ends - starts, STEM_BYTES)) - 1
    )
    return SubwordFeatures(
        (mix64(prefixes.ravel()) % TABLE_ROWS).astype(np.uint32),
        np.full(len(starts), len(STEM_BYTES)),
    )
