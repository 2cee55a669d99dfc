"""Exchange clustering (Kneser and Ney, 1993): find word classes that maximize a class bigram model's likelihood."""

from __future__ import annotations

import numpy as np

# Minimum gain to reassign a word, relative to the total bigram count, so rounding error cannot trigger a move.
_MIN_GAIN = 1e-11


def exchange_clustering(
    bigrams: np.ndarray, class_count: int, sweeps: int
) -> np.ndarray:
    """Assign a class to each word, where ``bigrams[i, j]`` counts how often word ``i`` precedes word ``j``.

    Each sweep removes every word from its class in turn and assigns it to the class with the highest
    log-likelihood gain. Iteration stops early once no assignment changes.
    """
    classes = np.arange(len(bigrams)) % class_count
    counts = class_bigrams(bigrams, classes, class_count)
    frequencies = bigrams.sum(axis=0) + bigrams.sum(axis=1)
    words_by_frequency = np.argsort(-frequencies, kind="stable")[
        : np.count_nonzero(frequencies)
    ]
    min_gain = _MIN_GAIN * counts.sum()
    for _ in range(sweeps):
        previous_classes = classes.copy()
        for word in words_by_frequency:
            current_class = classes[word]
            self_count = bigrams[word, word]
            out_counts = np.bincount(classes, bigrams[word], class_count)
            in_counts = np.bincount(classes, bigrams[:, word], class_count)
            out_counts[current_class] -= self_count
            in_counts[current_class] -= self_count
            _add(counts, current_class, -out_counts, -in_counts, -self_count)
            gains = _log_likelihood_gains(counts, out_counts, in_counts, self_count)
            if gains.max() > gains[current_class] + min_gain:
                classes[word] = gains.argmax()
            _add(counts, classes[word], out_counts, in_counts, self_count)
        if np.array_equal(classes, previous_classes):
            break
    return classes


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, class_count: int
) -> np.ndarray:
    membership = np.eye(class_count)[classes]
    return membership.T @ bigrams @ membership


def _add(
    counts: np.ndarray,
    target_class: int,
    out_counts: np.ndarray,
    in_counts: np.ndarray,
    self_count: float,
) -> None:
    counts[target_class] += out_counts
    counts[:, target_class] += in_counts
    counts[target_class, target_class] += self_count


def _log_likelihood_gains(
    counts: np.ndarray, out_counts: np.ndarray, in_counts: np.ndarray, self_count: float
) -> np.ndarray:
    """Return each class's log-likelihood gain from adding a word with the given transition counts."""
    bigram_deltas = _n_log_n_delta(counts, out_counts) + _n_log_n_delta(
        counts.T, in_counts
    )
    np.fill_diagonal(
        bigram_deltas,
        _n_log_n_delta(counts.diagonal(), out_counts + in_counts + self_count),
    )
    marginal_deltas = _n_log_n_delta(
        counts.sum(axis=1), out_counts.sum() + self_count
    ) + _n_log_n_delta(counts.sum(axis=0), in_counts.sum() + self_count)
    return bigram_deltas.sum(axis=1) - marginal_deltas


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    """Return the change in n log n when ``counts`` increases by ``increment``."""
    return (counts + increment) * np.log(
        np.maximum(counts + increment, 1)
    ) - counts * np.log(np.maximum(counts, 1))
