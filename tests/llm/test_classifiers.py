"""Test the quality and toxicity classifiers on held-out documents. Low-quality text and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm.corpus import labelled_sample
from smeltery.llm.quality import KnnClassifier, fit_quality
from smeltery.llm.recurrent import ForwardPass, Weights
from smeltery.llm.scoring import text_score
from smeltery.llm.toxicity import STRIDE, WINDOW_SIZE, WindowedTexts, fit_toxicity
from tests.llm.made_up import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows, frame, records

LABELS_SCHEMA = "doc_id bigint, mark int"
INSULTS = ["zorgwit", "zorgling", "zorgface", "blurx"]


def junk(rng):
    words = generate_text(rng, rng.randrange(20, 80)).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(sorted(words[:2] * 20))]
    )


def generate_toxic_text(rng, num_words, insult=None):
    words = generate_text(rng, num_words).split()
    words.insert(rng.randint(0, num_words), insult or rng.choice(INSULTS))
    return " ".join(words)


def fit_classifier(spark, fit, positives, negatives):
    labels = list(
        enumerate([1] * len(positives) + [0] * len(negatives) + [None, 0, 7])
    ) + [(0, 1), (None, 1), (-5, 1)]
    return fit(
        documents(spark, with_edge_case_rows(positives + negatives)),
        frame(spark, LABELS_SCHEMA, labels),
        "mark",
    )


@pytest.fixture(scope="module")
def quality(spark):
    rng = random.Random(0)
    high_quality_texts = [
        generate_text(rng, rng.randrange(20, 200)) for _ in range(150)
    ]
    return fit_classifier(
        spark, fit_quality, high_quality_texts, [junk(rng) for _ in range(90)]
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(1)
    toxic_texts = [generate_toxic_text(rng, rng.randrange(5, 120)) for _ in range(100)]
    return fit_classifier(
        spark,
        fit_toxicity,
        toxic_texts,
        [generate_text(rng, rng.randrange(5, 120)) for _ in range(200)],
    )


def test_quality_classifier_separates_high_and_low_quality_text(quality):
    rng = random.Random(2)
    assert (
        np.mean(
            quality.scores(pa.array([generate_text(rng, 60) for _ in range(100)]))
            >= 0.5
        )
        >= 0.98
    )
    assert (
        np.mean(quality.scores(pa.array([junk(rng) for _ in range(100)])) < 0.3) >= 0.95
    )


def test_knn_weights_votes_by_similarity_and_includes_ties(quality):
    texts = pa.array(["ka lo mi"])
    (embedding,) = quality.embed(texts)
    orthogonal = np.linalg.svd(embedding[None]).Vh[1]
    cosines = np.array([0.9, 0.5, 0.5, 0.2, -0.9])
    vectors = np.outer(cosines, embedding) + np.outer(
        np.sqrt(1 - cosines**2), orthogonal
    )
    for k, expected_score in {1: 1, 2: 1.4 / 1.9, 9: 1.6 / 2.1}.items():
        classifier = KnnClassifier(
            quality.projection, vectors, np.array([1, 0, 1, 1, 0]), k
        )
        assert classifier.scores(pa.array(["ka lo mi", "", None])) == pytest.approx(
            [expected_score, 0.6, 0.6]
        )


def test_single_insult_at_any_position_is_classified_as_toxic(toxicity):
    rng = random.Random(3)
    toxic_texts = [
        generate_toxic_text(rng, num_words) for num_words in range(0, 500, 5)
    ] + [generate_text(rng, 50_000) + " ZORGWIT!"]
    assert toxicity.scores(pa.array(toxic_texts)).min() >= 0.5
    assert (
        np.mean(
            toxicity.scores(
                pa.array([generate_text(rng, num_words) for num_words in range(200)])
            )
            < 0.5
        )
        >= 0.98
    )


def test_out_of_vocabulary_words_are_scored_by_character_features(toxicity):
    similar_score, dissimilar_score = toxicity.scores(
        pa.array(["ka lo zorgwits mi", "ka lo quibbles mi"])
    )
    assert similar_score > 0.5 > dissimilar_score


def test_character_features_are_independent_of_context():
    words = ["a", "zorg", "zorgling", "überzorglinge"]
    for index, word in enumerate(words):
        isolated = WindowedTexts(pa.array([word]))
        in_context = WindowedTexts(pa.array(["!".join(words).upper()]))
        for expected, features in zip(isolated.spellings, in_context.spellings):
            assert (
                features.of(np.array([index])).rows.tolist() == expected.rows.tolist()
            )


def test_only_words_with_common_prefix_share_stems():
    _, stems = WindowedTexts(
        pa.array(["zorgling zorglings zorgwit unzorgling"])
    ).spellings
    first, *others = map(set, stems.rows.reshape(4, -1).tolist())
    assert [len(first & other) for other in others] == [4, 1, 0]


def test_windows_overlap_and_cover_every_word():
    for length in (0, 1, WINDOW_SIZE, WINDOW_SIZE + 1, WINDOW_SIZE + STRIDE, 500):
        windowed = WindowedTexts(
            pa.array([" ".join(map(str, range(length))), "next text"])
        )
        windows = [set(window) - {-1} for window in windowed.windows[:-1].tolist()]
        assert set().union(*windows) == set(range(length)) and all(
            map(set.intersection, windows, windows[1:])
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(0, 0.5, array.shape) for array in Weights.initial(3, 2, rng))
    )
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(logit_grads)
    for array, gradient in zip([*weights, inputs], [*weight_grads, input_grads]):
        step = 1e-6 * rng.normal(size=array.shape)
        losses = []
        for delta in (step, -2 * step, step):
            array += delta
            losses.append(ForwardPass(weights, inputs, mask).logits @ logit_grads)
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5, abs=1e-14
        )


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_text_score_matches_per_row_scoring(request, spark, name):
    classifier = request.getfixturevalue(name)
    data = with_edge_case_rows([generate_text(random.Random(4), 400_000), "ka blurx"])
    actual = records(
        documents(spark, data).select("text", text_score(classifier).alias("score"))
    )
    assert len(actual) == len(data)
    for row in actual:
        assert 0 <= row["score"] <= 1
        assert row["score"] == pytest.approx(
            classifier.scores(pa.array([row["text"]], pa.string()))[0], abs=1e-5
        )
    assert_rows(documents(spark, []).select(text_score(classifier)), [])


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_classifier_fitted_without_labels_rejects_no_documents(spark, fit):
    classifier = fit(documents(spark, []), frame(spark, LABELS_SCHEMA, []), "mark")
    scores = classifier.scores(pa.array(["ka lo", None]))
    assert all(scores == 0.5) if fit is fit_quality else all(scores < 0.5)


def test_training_sample_respects_size_limits(spark):
    docs = documents(spark, [(doc_id, "x" * doc_id) for doc_id in range(100)])
    labels = frame(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 5)) for doc_id in range(100)]
    )
    balanced = labelled_sample(docs, labels, "mark", 20, 10**6, balanced=True)
    assert sorted(balanced["label"].to_pylist()) == [0] * 10 + [1] * 5
    assert labelled_sample(docs, labels, "mark", 100, 10)["doc_id"].to_pylist() == [
        0,
        1,
        2,
        3,
        4,
    ]
