"""Test pigeonhole-based approximate matching against a full dynamic-programming edit distance."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.decontamination import (
    PieceIndex,
    find_benchmark_matches,
    drop_contaminated,
)
from smeltery.llm.edit_distance import find_closest_match
from smeltery.llm.words import Words
from tests.llm.made_up import documents, edited, generate_text, with_edge_case_rows
from tests.support import assert_rows, frame, rows

ITEMS_SCHEMA = "item_id bigint, text string"


def edit_distance(pattern, text, *, anywhere=True):
    row = [0 if anywhere else length for length in range(len(text) + 1)]
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_search_finds_closest_substring(pattern, text):
    distance, start, end = find_closest_match(pattern, text, len(pattern))
    assert (
        distance
        == edit_distance(pattern, text)
        == edit_distance(pattern, text[start:end], anywhere=False)
    )
    assert find_closest_match(pattern, text, distance - 1) is None


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=16), max_size=4),
    st.lists(st.text("abc", max_size=40)),
    st.integers(0, 5),
)
def test_index_finds_all_matches_within_max_edit_distance(
    items, texts, edit_rate_tenths
):
    def to_space_separated(sequences):
        return pa.array(map(" ".join, sequences), pa.string())

    matches = PieceIndex(
        pa.array(range(len(items))), to_space_separated(items), edit_rate_tenths / 10
    ).matches(Words.normalized(to_space_separated(texts)))
    pairs = [
        (edit_distance(item, text), t, i)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
        if item
    ]
    assert {match[:3] for match in matches} == {
        pair
        for pair in pairs
        if pair[0] <= len(items[pair[2]]) * edit_rate_tenths // 10
    }


@pytest.mark.parametrize("max_index_bytes", [10**6, 500])
def test_finds_fuzzy_matches_and_drops_contaminated_documents(spark, max_index_bytes):
    rng = random.Random(0)
    items = [generate_text(rng, length) for length in (10, 25, 80)]
    edited_texts = [
        f"{generate_text(rng, 30)} {edited(rng, item, num_edits)}."
        for item in items
        for num_edits in range(0, 24, 3)
    ]
    data = with_edge_case_rows([*edited_texts, generate_text(rng, 300)]) + [
        (None, items[1])
    ]
    docs = documents(spark, data)
    benchmark = frame(
        spark, ITEMS_SCHEMA, [*enumerate([*items, None, "?!"]), (0, items[0])]
    )

    def find_reference_matches(text):
        distances = [
            edit_distance(item.split(), re.findall(r"\w+", text or ""))
            for item in items
        ]
        return [
            (item_id, distance)
            for item_id, distance in enumerate(distances)
            if distance <= len(items[item_id].split()) // 5
        ]

    matches = find_benchmark_matches(docs, benchmark, max_index_bytes=max_index_bytes)
    expected = [
        (doc_id, *match)
        for doc_id, text in data
        for match in find_reference_matches(text)
    ]
    assert_rows(matches.select("doc_id", "item_id", "distance"), expected)
    clean_rows = [row for row in data if not find_reference_matches(row[1])]
    assert rows(
        drop_contaminated(docs, benchmark, max_index_bytes=max_index_bytes)
    ) == rows(documents(spark, clean_rows))
    assert len(expected) > 10 < len(clean_rows)


def test_match_at_end_of_long_text_uses_code_point_offsets(spark):
    text = "Ⱥİ \U0001f600 " * 300_000 + "WHAT, then,\nis the Café's name?"
    benchmark = frame(spark, ITEMS_SCHEMA, [(7, "What is the café's name")])
    matches = find_benchmark_matches(documents(spark, [(1, text)]), benchmark)
    assert_rows(matches, [(1, 7, 6, 1, len(text) - 19, len(text) - 1)])


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, [(1, "text")])
    assert rows(drop_contaminated(docs, frame(spark, ITEMS_SCHEMA, []))) == rows(docs)
    assert_rows(
        find_benchmark_matches(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "text")])
        ),
        [],
    )
