"""Document quality scoring with k-nearest neighbours in a latent semantic space.

A text's terms are its words, word shapes and word repetitions. The TF-IDF matrix of a bounded
labelled sample is reduced with truncated SVD. The sample's vectors are broadcast, and documents
are scored in blocks using an exact nearest-neighbour search over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.llm.arrays import parent_indices
from smeltery.llm.corpus import labelled_sample
from smeltery.llm.words import Words, iter_chunks, mix64

WORD_TERMS = 640
SHAPE_TERMS = 380
REPEAT_TERMS = 4
TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS
BLOCK_DOCUMENTS = 64
FIT_DOCUMENTS = 256

_EPSILON = 1e-9


@dataclass(frozen=True)
class KnnClassifier:
    """A k-NN classifier over unit ``vectors`` and their ``labels``.

    ``projection`` maps weighted terms to the latent space of those vectors.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalize_rows(_term_weights(texts) @ self.projection)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's nearest neighbours with label 1, weighted by cosine similarity.

        Ties with the k-th neighbour are included. A text with no similar neighbours, such as a null
        or empty one, gets the mean of all labels, or 0.5 if there are none.
        """
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if not len(self.labels):
            return scores
        embeddings = self.embed(texts)
        kth = max(len(self.labels) - self.neighbours, 0)
        for start in range(0, len(texts), BLOCK_DOCUMENTS):
            similarities = embeddings[start : start + BLOCK_DOCUMENTS] @ self.vectors.T
            cutoff = np.maximum(
                np.partition(similarities, kth)[:, kth, None] - _EPSILON, _EPSILON
            )
            text_indices, neighbour_indices = np.divmod(
                np.flatnonzero(similarities >= cutoff), len(self.labels)
            )
            weights = similarities[text_indices, neighbour_indices]
            total_weight = np.bincount(text_indices, weights, len(similarities))
            positive_weight = np.bincount(
                text_indices,
                weights * self.labels[neighbour_indices],
                len(similarities),
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + BLOCK_DOCUMENTS],
                where=total_weight > 0,
            )
        return scores


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    dimensions: int = 32,
    neighbours: int = 7,
    max_labelled: int = 8192,
    max_bytes: int = 32 * 2**20,
) -> KnnClassifier:
    """Fit on a ``labelled_sample`` of at most ``max_labelled`` documents and ``max_bytes`` of text."""
    sample = labelled_sample(docs, labels, label, max_labelled, max_bytes)
    blocks = [
        _term_weights(chunk["text"]).astype(np.float32)
        for chunk in iter_chunks(sample.to_batches(FIT_DOCUMENTS))
    ]
    doc_freq = sum(
        (np.count_nonzero(block, axis=0) for block in blocks), np.zeros(TERMS)
    )
    idf = 1 + np.log((1 + len(sample)) / (1 + doc_freq))
    gram_matrix = np.zeros((TERMS, TERMS))
    for tfidf in (_normalize_rows(block * idf) for block in blocks):
        gram_matrix += tfidf.T @ tfidf
    projection = (
        idf[:, None]
        * np.linalg.eigh(gram_matrix).eigenvectors[:, ::-1][
            :, : min(dimensions, len(sample))
        ]
    )
    vectors = np.concatenate(
        [projection[:0], *(_normalize_rows(block @ projection) for block in blocks)]
    )
    return KnnClassifier(projection, vectors, sample["label"].to_numpy(), neighbours)


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each text's term counts, so that a few frequent terms do not dominate."""
    words = Words(texts)
    text_indices = parent_indices(words.counts)
    flat_indices = np.concatenate(
        [rows * TERMS + terms for rows, terms in _extract_terms(words, text_indices)]
    )
    return np.sqrt(
        np.bincount(flat_indices, minlength=len(texts) * TERMS).reshape(-1, TERMS)
    )


def _extract_terms(
    words: Words, text_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray | int]]:
    """Yield (text indices, term indices) for hashed words, word shapes and repeats of a recent word."""
    hashes = words.hashes()
    yield text_indices, hashes % WORD_TERMS
    char_classes = np.arange(256)
    for first, last in (b"az", b"AZ", b"09", b"\x80\xff"):
        char_classes[first : last + 1] = first
    shapes = (
        char_classes[words.data[words.starts]] * 256
        + char_classes[words.data[words.ends - 1]]
    )
    yield text_indices, WORD_TERMS + mix64(
        shapes * 4 + np.minimum((words.ends - words.starts) // 4, 3)
    ) % SHAPE_TERMS
    for lag in range(1, REPEAT_TERMS + 1):
        yield text_indices[lag:][
            (hashes[lag:] == hashes[:-lag])
            & (text_indices[lag:] == text_indices[:-lag])
        ], TERMS - lag


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), _EPSILON)
