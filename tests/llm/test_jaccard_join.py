"""Test the size-aware Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations
from unittest.mock import patch

import pytest

from smeltery.llm import jaccard_join, shingles
from smeltery.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.made_up import (
    documents,
    edited,
    reference_component_ids,
    reference_tokenize,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows, frame, rows


def build_shingles_and_edges(content, width=5, threshold=0.8):
    tokenized = [reference_tokenize(text) for _, text in content]
    shingle_sets = [
        {tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]
    return shingle_sets, edges


def brute_force_clusters(content, **options):
    shingle_sets, edges = build_shingles_and_edges(content, **options)
    ids = [doc_id for doc_id, _ in content]
    return list(zip(ids, map(len, shingle_sets), reference_component_ids(ids, edges)))


def generate_near_duplicates(rng):
    """Generate edit chains above and below the similarity threshold, plus short texts dominated by a shared passage."""
    passage, texts = generate_text(rng, 40), []
    for length in (8, 12, 30, 60, 60, 150, 400):
        variants = [generate_text(rng, length)]
        for _ in range(14):
            variants.append(
                edited(rng, rng.choice(variants), rng.randrange(2 + length // 60))
            )
        texts += variants
    texts += [
        f"{generate_text(rng, rng.randrange(9))} {passage} {generate_text(rng, rng.randrange(9))}"
        for _ in range(60)
    ]
    texts += [" ".join(passage.split()[:num_words]) for num_words in range(1, 16)]
    return rng.sample(texts, len(texts)) + [texts[0].upper()]


@pytest.mark.parametrize(
    ("session", "sets", "method"),
    [
        ("large", {}, {}),
        ("spark", {}, {"boundary": 8}),
        ("spark", {"width": 2, "threshold": 0.75}, {"boundary": 12, "subset_size": 3}),
        ("spark", {"width": 1, "threshold": 0.5}, {"boundary": 0}),
    ],
)
def test_groups_match_brute_force_for_any_size_boundary(request, session, sets, method):
    data = with_edge_case_rows(generate_near_duplicates(random.Random(len(method))))
    with patch.object(shingles, "SAMPLE_STRIDE", 2):
        groups = find_similar_groups(
            documents(request.getfixturevalue(session), data), **sets, **method
        )
    assert_rows(groups.drop("text_hash"), brute_force_clusters(data, **sets))


@pytest.mark.parametrize("boundary", [None, 10])
def test_finds_all_similar_pairs(spark, boundary):
    data = with_edge_case_rows(generate_near_duplicates(random.Random(5)))
    shingle_sets, edges = build_shingles_and_edges(data)
    pairs, members = find_similar_pairs(documents(spark, data), boundary=boundary)
    degrees = Counter(chain.from_iterable(edges))
    assert_rows(
        members.drop("set_id"),
        [(doc_id, degrees[index]) for index, (doc_id, _) in enumerate(data)],
    )
    distinct_pairs = {
        frozenset(frozenset(shingle_sets[node]) for node in edge)
        for edge in edges
        if shingle_sets[edge[0]] != shingle_sets[edge[1]]
    }
    assert_rows(
        pairs.select("similarity"),
        [(len(a & b) / len(a | b),) for a, b in distinct_pairs],
    )


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark):
    rng = random.Random(1)
    original = generate_text(rng, 200)
    data = list(
        enumerate([edited(rng, original, 1) for _ in range(3000)] + [original] * 1000)
    )
    with patch.object(
        jaccard_join, "_verified", wraps=jaccard_join._verified
    ) as verify_spy:
        assert rows(find_similar_groups(documents(spark, data)), "component_id") == {
            (0,): 4000
        }
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 3 * 3000


def test_size_boundary_separates_low_overlap_from_high_overlap_sets(spark):
    low_overlap = [([0, 2 * n + 1, 2 * n + 2],) for n in range(200)]
    high_overlap = [
        ([-n for n in range(1, 20)] + [1000 + index],) for index in range(200)
    ]
    signatures = frame(
        spark, "signature array<bigint>, set_id int", low_overlap + high_overlap
    )
    assert choose_size_boundary(signatures, 2) == 3


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(random.Random(2), 100)
    expected = [
        (1, text + " end"),
        (3, None),
        (4, None),
        (5, "twice"),
        (5, "other"),
        (None, "no id"),
    ]
    docs = documents(
        spark, [(2, text), *expected, (5, "twice"), (6, "TWICE"), (None, text)]
    )
    assert rows(drop_near_duplicates(docs)) == rows(documents(spark, expected))


def test_deduplication_handles_empty_input(large):
    assert_rows(drop_near_duplicates(documents(large, [])), [])
