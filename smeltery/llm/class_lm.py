"""A class-based n-gram language model (Brown et al., 1992), trained on and applied to a full corpus.

    P(token | history) = P(token class | preceding classes) * P(token | token class)

Each text is tokenized into ASCII-lowercased words followed by an end token. Exchange clustering
assigns the most frequent tokens to classes individually. All other tokens are clustered in hash
buckets (``pools``) keyed on their last two bytes, which also gives out-of-vocabulary words a
class. A *unit* is either a frequent token or a hash bucket.

All counts are computed over the full training set. The vocabulary stays in a DataFrame: only a
bounded set of top tokens (the ``head``) is broadcast, and counts for rarer tokens are joined in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import to_list_array, concat_ranges, reduce_rows
from smeltery.llm.corpus import select_texts
from smeltery.llm.exchange import exchange_clustering
from smeltery.llm.words import Words, iter_chunks
from smeltery.operators.joins import skew_join
from smeltery.operators.sizing import materialize

NUM_HASH_BUCKETS = 509
PSEUDOCOUNT = 0.5

_END_TOKEN = 0


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts: per-token ``hashes`` and buckets (``pools``), and per-text ``counts``."""

    hashes: np.ndarray
    pools: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = Words.lowered(texts)
        last_byte, prev_byte = (
            words.data[np.maximum(words.ends - offset, words.starts)].astype(np.int32)
            for offset in (1, 2)
        )
        buckets = (prev_byte * 256 + last_byte) % NUM_HASH_BUCKETS
        text_ends = words.bounds[1:]
        return cls(
            np.insert(words.hashes(), text_ends, _END_TOKEN),
            np.insert(buckets, text_ends, 0),
            words.counts + 1,
        )

    def units(self, frequent_tokens: pd.Index) -> np.ndarray:
        return _to_unit_ids(self.hashes, self.pools, frequent_tokens)

    def grams(
        self, symbols: np.ndarray, start_symbol: int, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Return each token's n-gram as a flat index into ``shape``, left-padding each text with ``start_symbol``."""
        positions = concat_ranges(0, self.counts)
        history = [
            np.where(positions >= lag, np.roll(symbols, lag), start_symbol)
            for lag in reversed(range(len(shape)))
        ]
        return np.ravel_multi_index(history, shape)


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based n-gram model.

    ``vocabulary`` holds the ``count`` of every ``token``, and ``head`` holds the counts of the most
    frequent ones. ``classes`` is indexed by unit, and ``transitions`` by the classes of an n-gram.
    A token's emission probability is proportional to its count plus ``PSEUDOCOUNT``, with all
    out-of-vocabulary words treated as one extra token. ``class_totals`` holds the per-class sums
    of these smoothed counts.
    """

    vocabulary: DataFrame
    head: pd.Series
    frequent: pd.Index
    classes: np.ndarray
    transitions: np.ndarray
    class_totals: np.ndarray
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        order: int = 3,
        class_count: int = 48,
        frequent_words: int = 1536,
        head_words: int = 2**18,
        sweeps: int = 8,
        prior_weight: float = 200.0,
    ) -> ClassModel:
        """Fit the model on the ``text`` column. Nulls are treated as empty, and rows are not deduplicated.

        The top ``frequent_words`` tokens are clustered individually. Each class n-gram is smoothed
        towards the next lower-order distribution, weighted as ``prior_weight`` observations.
        ``head_words`` limits the broadcast size and does not affect the scores.
        """
        texts = select_texts(docs).select("text")
        partial_counts = texts.mapInArrow(
            _count_tokens, "token bigint, pool int, count bigint"
        )
        vocabulary = materialize(
            partial_counts.groupBy("token", "pool").agg(F.sum("count").alias("count"))
        )
        top_tokens = _get_top_tokens(vocabulary, max(head_words, frequent_words))
        frequent_tokens = pd.Index(top_tokens["token"][:frequent_words])
        start_unit = _end_unit_id(frequent_tokens)

        bigram_shape = (NUM_HASH_BUCKETS + len(frequent_tokens),) * 2
        bigrams = _count_ngrams(
            texts,
            lambda tokens: tokens.units(frequent_tokens),
            start_unit,
            bigram_shape,
        )
        classes = exchange_clustering(bigrams, class_count, sweeps)
        ngram_shape = (class_count,) * order
        ngrams = _count_ngrams(
            texts,
            lambda tokens: classes[tokens.units(frequent_tokens)],
            classes[start_unit],
            ngram_shape,
        )

        unit_sizes = np.append(
            -np.bincount(
                top_tokens["pool"][:frequent_words], minlength=NUM_HASH_BUCKETS
            ),
            np.ones(len(frequent_tokens)),
        )
        for bucket, bucket_size in vocabulary.groupBy("pool").count().collect():
            unit_sizes[bucket] += bucket_size
        class_totals = (
            np.bincount(
                classes, bigrams.sum(axis=0) + PSEUDOCOUNT * unit_sizes, class_count
            )
            + PSEUDOCOUNT
        )
        corpus_stats = int(bigrams.sum()), int(unit_sizes.sum())
        head_counts = top_tokens.set_index("token")["count"]
        return cls(
            vocabulary,
            head_counts,
            frequent_tokens,
            classes,
            _smoothed_probabilities(ngrams, prior_weight),
            class_totals,
            *corpus_stats,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row of ``docs``, including duplicates. A null or empty text contains only the end token.

        ``score`` is the text's log10 probability and ``perplexity`` is its per-token perplexity.
        ``base_score`` is the score under a unigram model with the same pseudocount. ``n_known`` is
        how many of the ``n_tokens`` were seen in training, and ``train_tokens`` is the training set size.
        """
        head_scores = materialize(
            self._head_scores(docs).withColumn(
                "row_id", F.monotonically_increasing_id()
            )
        )
        rare_tokens = head_scores.select("row_id", F.explode("rare").alias("token"))
        matches_by_row = skew_join(rare_tokens, self.vocabulary, ["token"]).groupBy(
            "row_id"
        )
        tail_scores = matches_by_row.agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") / PSEUDOCOUNT + 1)).alias("gain"),
        )
        log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
        log_unigram_total = float(
            np.log10(self.train_tokens + PSEUDOCOUNT * (self.distinct_tokens + 1))
        )
        score = log_counts + F.col("log_classes")
        return head_scores.join(tail_scores, "row_id", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_head") + F.coalesce("known", F.lit(0))).alias("n_known"),
            F.lit(self.train_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_unigram_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def classes_of(self, words: list[str]) -> list[int]:
        """Return the class of each word, including out-of-vocabulary words."""
        return self.classes[
            Tokens.of(pa.array([" ".join(words)])).units(self.frequent)
        ][:-1].tolist()

    @property
    def end_class(self) -> int:
        return int(self.classes[_end_unit_id(self.frequent)])

    def _head_scores(self, docs: DataFrame) -> DataFrame:
        """Compute partial scores per text, treating tokens outside the head as unseen and listing them in ``rare``."""
        log_classes = np.log10(self.transitions / self.class_totals)
        start_class = self.end_class
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.head, self.frequent, self.classes, log_classes)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            head_counts, frequent_tokens, classes, class_scores = broadcast_model.value
            for chunk in iter_chunks(batches):
                tokens = Tokens.of(chunk["text"])
                counts = head_counts.reindex(tokens.hashes, fill_value=0).to_numpy()
                ngram_ids = tokens.grams(
                    classes[tokens.units(frequent_tokens)],
                    start_class,
                    class_scores.shape,
                )
                n_head = reduce_rows(np.add, np.sign(counts), tokens.counts)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": tokens.counts,
                        "n_head": n_head,
                        "log_counts": reduce_rows(
                            np.add, np.log10(counts + PSEUDOCOUNT), tokens.counts
                        ),
                        "log_classes": reduce_rows(
                            np.add, class_scores.ravel()[ngram_ids], tokens.counts
                        ),
                        "rare": to_list_array(
                            tokens.hashes[counts == 0], tokens.counts - n_head
                        ),
                    }
                )

        score_fields = (
            "n_tokens bigint, n_head bigint, log_counts double, log_classes double"
        )
        return select_texts(docs).mapInArrow(
            score_batches, f"doc_id bigint, {score_fields}, rare array<bigint>"
        )


def _to_unit_ids(
    hashes: np.ndarray, buckets: np.ndarray, frequent_tokens: pd.Index
) -> np.ndarray:
    ranks = frequent_tokens.get_indexer(hashes)
    return np.where(ranks < 0, buckets, NUM_HASH_BUCKETS + ranks)


def _end_unit_id(frequent_tokens: pd.Index) -> int:
    """Return the unit ID of the end token, which is also used as start-of-text padding."""
    return int(_to_unit_ids(np.array([_END_TOKEN]), np.array([0]), frequent_tokens)[0])


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk["text"])
        codes, unique_hashes = pd.factorize(tokens.hashes)
        buckets = np.empty(len(unique_hashes), np.int32)
        buckets[codes] = tokens.pools
        yield pa.record_batch(
            {"token": unique_hashes, "pool": buckets, "count": np.bincount(codes)}
        )


def _get_top_tokens(vocabulary: DataFrame, limit: int) -> pd.DataFrame:
    """Return the ``limit`` most frequent tokens, using a count histogram to prune the vocabulary before sorting."""
    count_bin = F.floor(4 * F.log2("count"))
    running_total = min_bin = 0
    for min_bin, bin_size in sorted(
        vocabulary.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (running_total := running_total + bin_size) >= limit:
            break
    return (
        vocabulary.filter(count_bin >= min_bin)
        .orderBy(F.desc("count"), "token")
        .limit(limit)
        .toArrow()
        .to_pandas()
    )


def _count_ngrams(
    texts: DataFrame,
    to_symbols: Callable[[Tokens], np.ndarray],
    start_symbol: int,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Count symbol n-grams across all texts into a fixed-size array of the given ``shape``."""
    size = int(np.prod(shape))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for chunk in iter_chunks(batches):
            tokens = Tokens.of(chunk["text"])
            np.add.at(counts, tokens.grams(to_symbols(tokens), start_symbol, shape), 1)
        ngram_ids = np.flatnonzero(counts)
        yield pa.record_batch({"cell": ngram_ids, "count": counts[ngram_ids]})

    totals = (
        texts.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return (
        np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size)
        .astype(float, copy=False)
        .reshape(shape)
    )


def _smoothed_probabilities(ngrams: np.ndarray, prior_weight: float) -> np.ndarray:
    """Return the smoothed probability of each n-gram's last class, given the preceding classes."""
    prior = (
        _smoothed_probabilities(ngrams.sum(axis=0), prior_weight)
        if ngrams.ndim > 1
        else 1 / len(ngrams)
    )
    return (ngrams + prior_weight * prior) / (
        ngrams.sum(axis=-1, keepdims=True) + prior_weight
    )
