"""Score toxicity with a recurrent network applied to overlapping windows of each text.

Each input concatenates a word's own embedding, if it is in the vocabulary, with the mean
embeddings of its character 4-grams and of its stems, which also cover unseen spellings. A text's
score is the maximum over its windows. Since labels are per document, training alternates between
selecting each document's highest-scoring window and fitting the network to those windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_rows,
    runs,
)
from smeltery.llm.corpus import labelled_sample
from smeltery.llm.recurrent import Adam, ForwardPass, Weights, sigmoid
from smeltery.llm.shingles import shingle_sets
from smeltery.llm.spelling import (
    TABLE_ROWS,
    SubwordFeatures,
    hash_char_ngrams,
    hash_stems,
)
from smeltery.llm.words import Words

WINDOW_SIZE = 32
STRIDE = 28
EMBEDDING_DIM = 8
MAX_VOCABULARY = 2**16
MIN_DOCUMENT_FREQUENCY = 2
FOLDS = 12
BLOCK_WINDOWS = 256
BATCH_WINDOWS = 64
NETWORK_LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 1.0


class WindowedTexts:
    """Texts split into sliding windows. A text without words has one empty window.

    ``codes`` maps each word to its index in ``hashes``, the distinct words, whose subword features
    are in ``spellings``. ``windows`` holds one row of codes per window, padded with -1.
    """

    def __init__(self, texts: pa.Array):
        words = Words.normalized(texts)
        self.word_counts = words.counts
        self.codes, self.hashes = pd.factorize(words.hashes())
        occurrence_idx = np.empty(len(self.hashes), np.int64)
        occurrence_idx[self.codes] = np.arange(len(self.codes))
        word_spans = (
            words.data,
            words.starts[occurrence_idx],
            words.ends[occurrence_idx],
        )
        self.spellings = [hash_char_ngrams(*word_spans), hash_stems(*word_spans)]

        max_offsets = np.maximum(words.counts - WINDOW_SIZE, 0)
        self.window_counts = 1 - (-max_offsets // STRIDE)
        text_idx = parent_indices(self.window_counts)
        starts = words.bounds[text_idx] + np.minimum(
            STRIDE * concat_ranges(0, self.window_counts), max_offsets[text_idx]
        )
        padded = np.append(self.codes, np.full(WINDOW_SIZE, -1)).astype(np.int32)
        self.windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_SIZE)[
            starts
        ]
        self.windows[np.arange(WINDOW_SIZE) >= words.counts[text_idx, None]] = -1

    def parts(self, vocabulary: pd.Index) -> list[SubwordFeatures]:
        """Return each distinct word's rows in the word, n-gram and stem tables. Unknown words share row 0."""
        vocab_ids = vocabulary.get_indexer(self.hashes) + 1
        return [SubwordFeatures(vocab_ids, np.ones_like(vocab_ids)), *self.spellings]


@dataclass(frozen=True)
class ToxicityNetwork:
    """A toxicity classifier. ``tables`` holds the embeddings of ``vocabulary`` words, n-grams and stems."""

    vocabulary: pd.Index
    tables: list[np.ndarray]
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the highest toxicity probability among each text's windows; 0 if the text is null or has no words."""
        windowed = WindowedTexts(texts)
        embeddings = self.vectors(windowed.parts(self.vocabulary))
        forward_passes = (
            ForwardPass(self.weights, embeddings.take(block.T, 0).mT, block.T >= 0)
            for block in _split_into_blocks(windowed.windows)
        )
        max_logits = reduce_rows(
            np.maximum,
            np.concatenate([forward.logits for forward in forward_passes]),
            windowed.window_counts,
        )
        return np.where(
            windowed.word_counts > 0, sigmoid(max_logits.astype(float)), 0.0
        )

    def vectors(self, word_features: list[SubwordFeatures]) -> np.ndarray:
        """Return the input embedding of each word, plus a final row of zeros for padding."""
        return np.pad(
            np.hstack(list(map(SubwordFeatures.mean, word_features, self.tables))),
            [(0, 1), (0, 0)],
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    hidden: int = 12,
    searches: int = 3,
    steps: int = 80,
    max_labelled: int = 6000,
    max_bytes: int = 8 * 2**20,
    seed: int = 0,
) -> ToxicityNetwork:
    """Train on a balanced ``labelled_sample`` of at most ``max_labelled`` documents and ``max_bytes`` of text.

    Training runs ``searches`` rounds, each selecting the highest-scoring windows and then making
    ``steps`` updates. If the sample contains no words, the network classifies nothing as toxic.
    """
    sample = labelled_sample(
        docs, labels, label, max_labelled, max_bytes, balanced=True
    )
    return train(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        hidden,
        searches,
        steps,
        seed,
    )


def train(
    texts: pa.Array,
    labels: np.ndarray,
    hidden: int,
    searches: int,
    steps: int,
    seed: int,
) -> ToxicityNetwork:
    rng = np.random.default_rng(seed)
    keep_mask = _deduplicate_texts(texts, labels)
    windowed = WindowedTexts(texts.filter(keep_mask))
    labels = labels[keep_mask]
    trainer = _Trainer(
        windowed, labels, Weights.initial(3 * EMBEDDING_DIM, hidden, rng)
    )
    for round_idx in range(searches if len(windowed.hashes) else 0):
        top_windows = trainer.worst_windows(by_network=round_idx > 0)
        for step in range(round_idx * steps, (round_idx + 1) * steps):
            trainer.update(
                rng.choice(top_windows, BATCH_WINDOWS),
                pace=1 - step / (searches * steps),
            )
    return trainer.network


class _Trainer:
    """Holds a ``network`` and its training windows.

    The first dimension of each embedding is initialized to the ``_log_odds_scores`` value of its word,
    n-gram or stem. The contribution of a document's own fold is subtracted from its inputs to prevent
    target leakage. Otherwise its rarest words would reveal its label and the network would not generalize.
    """

    def __init__(self, windowed: WindowedTexts, labels: np.ndarray, weights: Weights):
        folds = np.argsort(np.argsort(labels, kind="stable")) % FOLDS
        self._reading = windowed
        self._labels, self._folds = np.repeat(
            [labels, folds], windowed.window_counts, axis=1
        )
        text_idx, word_codes = _distinct_pairs(
            parent_indices(windowed.word_counts), windowed.codes
        )
        doc_freqs = np.bincount(word_codes)
        vocab_codes = np.argsort(-doc_freqs, kind="stable")[
            : min(np.sum(doc_freqs >= MIN_DOCUMENT_FREQUENCY), MAX_VOCABULARY)
        ]
        vocabulary = pd.Index(windowed.hashes[vocab_codes])
        self._parts = windowed.parts(vocabulary)
        tables = [
            np.zeros((num_rows, EMBEDDING_DIM), np.float32)
            for num_rows in (len(vocab_codes) + 1, TABLE_ROWS, TABLE_ROWS)
        ]

        group_ids = (2 * folds + labels)[text_idx]
        codes_by_group = [
            word_codes[group_ids == group_id] for group_id in range(2 * FOLDS)
        ]
        # Indexed by word, fold and table; the last word index is for padding.
        self._own_share = np.zeros(
            (len(windowed.hashes) + 1, FOLDS, len(tables)), np.float32
        )
        for table_idx, (features, table) in enumerate(zip(self._parts, tables)):
            counts = np.array(
                [
                    np.bincount(features.of(codes).rows, minlength=len(table))
                    for codes in codes_by_group
                ],
                np.float32,
            )
            counts = counts.reshape(FOLDS, 2, -1)
            table[:, 0] = _log_odds_scores(counts.sum(axis=0))
            out_of_fold_scores = np.column_stack(
                [
                    _log_odds_scores(other_counts)
                    for other_counts in counts.sum(axis=0) - counts
                ]
            )
            self._own_share[:-1, :, table_idx] = features.mean(
                table[:, :1] - out_of_fold_scores
            )

        weights.output_bias[:] = -1
        self.network = ToxicityNetwork(vocabulary, tables, weights)
        self._optimizer = Adam(weights)

    def worst_windows(self, by_network: bool) -> np.ndarray:
        """Return each document's highest-scoring window. Log-odds scores stand in for an untrained network."""
        scores = []
        for block in _split_into_blocks(np.arange(len(self._labels))):
            inputs, mask, *_ = self._inputs(block)
            max_log_odds = inputs[:, ::EMBEDDING_DIM].sum(axis=1).max(axis=0)
            scores.append(
                ForwardPass(self.network.weights, inputs, mask).logits
                if by_network
                else max_log_odds
            )
        counts = self._reading.window_counts
        return np.lexsort((-np.concatenate(scores), parent_indices(counts)))[
            sizes_to_offsets(counts)[:-1]
        ]

    def update(self, batch: np.ndarray, pace: float) -> None:
        """Take one gradient step on the logistic loss. Embeddings use plain SGD, so rare words change little."""
        inputs, mask, word_features, inverse_idx = self._inputs(batch)
        forward = ForwardPass(self.network.weights, inputs, mask, for_training=True)
        logit_grads = (sigmoid(forward.logits) - self._labels[batch]) / len(batch)
        weight_grads, input_grads = forward.gradients(logit_grads.astype(np.float32))
        self._optimizer.step(weight_grads, pace * NETWORK_LEARNING_RATE)
        word_grads = np.zeros(
            (len(word_features[0].counts), inputs.shape[1]), np.float32
        )
        np.add.at(
            word_grads,
            inverse_idx,
            pace * EMBEDDING_LEARNING_RATE * input_grads.mT[mask],
        )
        for features, table, gradients in zip(
            word_features,
            self.network.tables,
            np.hsplit(word_grads, len(word_features)),
        ):
            features.descend(table, gradients)

    def _inputs(
        self, batch: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[SubwordFeatures], np.ndarray]:
        """Return a batch's inputs, non-padding mask, distinct word features, and each word's index into those."""
        codes = self._reading.windows[batch].T
        unique_codes, inverse_idx = np.unique(codes[codes >= 0], return_inverse=True)
        word_features = [features.of(unique_codes) for features in self._parts]
        rows = np.full(codes.shape, -1)
        rows[codes >= 0] = inverse_idx
        inputs = self.network.vectors(word_features).take(rows, 0)
        inputs[..., ::EMBEDDING_DIM] -= self._own_share[codes, self._folds[batch]]
        return inputs.mT, codes >= 0, word_features, inverse_idx


def _split_into_blocks(windows: np.ndarray) -> list[np.ndarray]:
    return np.split(windows, range(BLOCK_WINDOWS, len(windows), BLOCK_WINDOWS))


def _deduplicate_texts(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask of texts that share neither their min nor max trigram hash with an earlier same-label text.

    Without deduplication, many copies of one toxic text would make all its rare words look toxic.
    """
    trigrams, sizes, _ = shingle_sets(texts, 3)
    signatures = (
        reduce_rows(ufunc, trigrams, sizes) for ufunc in (np.minimum, np.maximum)
    )
    return ~np.any(
        [pd.Series(hashes ^ labels).duplicated() for hashes in signatures], axis=0
    )


def _distinct_pairs(
    text_idx: np.ndarray, feature_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_idx << 32 | feature_idx)
    return np.divmod(pairs[runs(pairs)[0]], 2**32)


def _log_odds_scores(counts: np.ndarray) -> np.ndarray:
    """Score how strongly each feature indicates toxicity, given its clean and toxic ``counts``.

    The score is the log odds ratio minus its standard error, floored at 0.
    """
    toxic_prior = (counts[1].sum() + 1) / (counts.sum() + 2)
    clean = counts[0] + 1 - toxic_prior
    toxic = counts[1] + toxic_prior
    lower_bound = np.log(toxic / clean * (1 - toxic_prior) / toxic_prior) - np.sqrt(
        1 / toxic + 1 / clean
    )
    return (counts.sum(axis=0) >= MIN_DOCUMENT_FREQUENCY) * np.maximum(lower_bound, 0)
