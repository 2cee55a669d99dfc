"""Test the class-based language model against a pure-Python reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from smeltery.llm.class_lm import ClassModel
from smeltery.llm.exchange import class_bigrams, exchange_clustering
from tests.llm.made_up import (
    documents,
    reference_tokenize,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows, records

END = " "


def log_likelihood(bigrams, classes):
    def n_log_n(counts):
        return (counts * np.log(np.maximum(counts, 1))).sum()

    counts = class_bigrams(bigrams, classes, 4)
    return n_log_n(counts) - n_log_n(counts.sum(axis=0)) - n_log_n(counts.sum(axis=1))


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = np.random.default_rng(0).poisson(1.0, (30, 30)).astype(float) ** 3
    classes = exchange_clustering(bigrams, 4, sweeps=100)
    neighbours = (
        np.where(np.arange(30) == word, target, classes)
        for word in range(30)
        for target in range(4)
    )
    assert max(log_likelihood(bigrams, other) for other in neighbours) == pytest.approx(
        log_likelihood(bigrams, classes), abs=1e-6
    )


def test_model_separates_parts_of_speech_and_is_sensitive_to_word_order(spark):
    rng = random.Random(0)
    parts_of_speech = [
        ["the", "a", "one"],
        ["cat", "dog", "bird", "fox"],
        ["runs", "sleeps", "sings"],
    ]
    texts = [
        " ".join(rng.choice(words) for words in parts_of_speech * 4) for _ in range(200)
    ]
    model = ClassModel.fit(documents(spark, enumerate(texts)), class_count=4, order=2)
    classes = [set(model.classes_of(words)) for words in parts_of_speech]
    assert len(set.union(*classes)) == sum(map(len, classes))
    fluent, shuffled = records(
        model.score(documents(spark, enumerate(["A fox sings", "sings fox a"]))).sort(
            "doc_id"
        )
    )
    assert fluent["base_score"] == pytest.approx(shuffled["base_score"])
    assert fluent["score"] > fluent["base_score"] > shuffled["score"]


def test_scores_match_reference_including_words_outside_broadcast_vocabulary(large):
    rng = random.Random(1)
    train_rows = with_edge_case_rows(
        generate_text(rng, rng.randrange(200)) for _ in range(60)
    )
    train_rows.append((800, "q q\nq\tq\rq"))
    eval_rows = [
        *train_rows,
        (900, generate_text(rng, 50) + " unseen"),
        (901, "ka " * 800_000),
    ]
    model = ClassModel.fit(
        documents(large, train_rows),
        class_count=5,
        frequent_words=20,
        head_words=30,
        prior_weight=9,
    )

    def tokenize(text):
        return [*reference_tokenize(text), END]

    def get_trigrams(text):
        class_ids = [classes[token] for token in [END, END, *tokenize(text)]]
        return zip(class_ids, class_ids[1:], class_ids[2:])

    vocabulary = sorted(
        {word for _, text in eval_rows for word in reference_tokenize(text)}
    )
    classes = dict(zip(vocabulary, model.classes_of(vocabulary))) | {
        END: model.end_class
    }
    train_counts = Counter(token for _, text in train_rows for token in tokenize(text))
    ngram_counts = Counter(
        ngram[start:]
        for _, text in train_rows
        for ngram in get_trigrams(text)
        for start in range(3)
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    class_totals = {
        class_id: 0.5
        + sum(
            n + 0.5 for token, n in train_counts.items() if classes[token] == class_id
        )
        for class_id in range(5)
    }

    def transition_prob(ngram):
        return (
            (ngram_counts[ngram] + 9 * transition_prob(ngram[1:]))
            / (context_counts[ngram[:-1]] + 9)
            if ngram
            else 1 / 5
        )

    def build_expected_row(doc_id, text):
        doc_counts = Counter(tokenize(text))
        log_count_sum = sum(
            n * math.log10(train_counts[token] + 0.5) for token, n in doc_counts.items()
        )
        base_score = log_count_sum - doc_counts.total() * math.log10(
            train_counts.total() + 0.5 * (len(train_counts) + 1)
        )
        score = log_count_sum + sum(
            n * math.log10(transition_prob(g) / class_totals[g[-1]])
            for g, n in Counter(get_trigrams(text)).items()
        )
        in_vocab_count = sum(
            n for token, n in doc_counts.items() if token in train_counts
        )
        metrics = (
            pytest.approx(metric, rel=1e-9)
            for metric in (base_score, score, 10 ** (-score / doc_counts.total()))
        )
        return (
            doc_id,
            doc_counts.total(),
            in_vocab_count,
            train_counts.total(),
            *metrics,
        )

    actual = sorted(
        (
            tuple(row.values())
            for row in records(model.score(documents(large, eval_rows)))
        ),
        key=str,
    )
    assert actual == sorted((build_expected_row(*row) for row in eval_rows), key=str)
    assert model.transitions.sum(axis=-1) == pytest.approx(1)


def test_model_fitted_on_empty_corpus_is_uniform(spark):
    model = ClassModel.fit(documents(spark, []), class_count=10)
    assert_rows(model.score(documents(spark, [])), [])
    (row,) = records(model.score(documents(spark, [(1, "word")])))
    assert tuple(row.values()) == pytest.approx((1, 2, 0, 0, 0, -2, 10))
