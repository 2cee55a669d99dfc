"""Vectorized tokenization and word hashing for batches of texts, without allocating a Python object per word.

Words and n-grams are identified by 64-bit hashes, with a collision rate of about one in 10^19 pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import sizes_to_offsets, concat_ranges, reduce_rows

CHUNK_BYTES = 2 * 2**20
CHUNK_TEXTS = 2048

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts within ``CHUNK_BYTES`` and ``CHUNK_TEXTS``. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_TEXTS)
        yield slice(start, stop)
        start = stop


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying ``chunk_slices`` to its ``text`` column."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values.view(np.uint64)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values.view(np.int64)


def ngram_hashes(word_hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """For each n from 1 to ``max_n``, yield the hashes of the n-grams starting at each position."""
    hashes = word_hashes
    yield hashes
    for offset in range(1, max_n):
        hashes = hashes[:-1] * _ODD_MULTIPLIER.view(np.int64) + word_hashes[offset:]
        yield hashes


class Words:
    """A batch of tokenized texts stored in one contiguous buffer. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte offset ``text_starts[t]`` and has
    ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, *, drop_punctuation: bool = False):
        """Split on ASCII whitespace, or on all non-alphanumeric ASCII characters if ``drop_punctuation`` is set."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        _, offsets, content = pc.binary_join_element_wise(empty, texts, space).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        # Each text is prefixed with a space. The padding keeps 8-byte reads from inside any word in bounds.
        self.data = data = np.append(
            np.frombuffer(content, np.uint8, offsets[-1]),
            np.full(8, ord(" "), np.uint8),
        )
        if drop_punctuation:
            is_word_byte = (
                ((data | 32) - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
            )
        else:
            is_word_byte = (data != ord(" ")) & (data - ord("\t") > 4)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = offsets[:-1] + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def lowered(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and split on whitespace."""
        return cls(pc.ascii_lower(texts))

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Lowercase all letters and split on whitespace and ASCII punctuation."""
        return cls(pc.utf8_lower(texts), drop_punctuation=True)

    def hashes(self) -> np.ndarray:
        """Hash every word in 8-byte blocks. Most words fit in a single block."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(blocks[starts] & _LOW_BYTES[np.minimum(remaining_bytes, 8)])
                + remaining_bytes
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        steps = (lengths[long_idx] - 1) // 8
        starts = np.repeat(self.starts[long_idx], steps) + 8 * concat_ranges(1, steps)
        hashes[long_idx] += reduce_rows(
            np.add,
            hash_blocks(starts, np.repeat(self.ends[long_idx], steps) - starts),
            steps,
        )
        return hashes

    def spellings(self, word_indices: np.ndarray) -> list[str]:
        data = self.data.tobytes()
        spans = zip(
            self.starts[word_indices].tolist(), self.ends[word_indices].tolist()
        )
        return [data[start:end].decode(errors="replace") for start, end in spans]

    def code_points(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte ``offsets`` in ``data`` to code point offsets within the corresponding texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.text_starts[text_indices]
        return (
            offsets
            - starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, starts)
            )
        )
