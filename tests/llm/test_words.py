"""Test vectorized tokenization against regex reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.arrays import label_components
from smeltery.llm.words import CHUNK_BYTES, CHUNK_TEXTS, Words, chunk_slices
from tests.llm.made_up import reference_component_ids, reference_tokenize

TEXTS = st.lists(
    st.none() | st.text("aAbZz09@[`{/: \t\r\x08\x0e\x00é\xa0\U0001f600", max_size=40),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_by_content(texts):
    words = Words.lowered(pa.array(["before", *texts], pa.string())[1:])
    expected = [word for text in texts for word in reference_tokenize(text)]
    assert words.spellings(np.arange(len(words.starts))) == expected
    assert words.counts.tolist() == [len(reference_tokenize(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_normalized_words_map_to_code_point_offsets(texts):
    words = Words.normalized(pa.array(texts, pa.string()))
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    spans = zip(
        words.code_points(text_indices, words.starts),
        words.code_points(text_indices, words.ends),
    )
    word_pattern = re.compile("[A-Za-z0-9\x80-\U0010ffff]+")
    assert list(spans) == [
        match.span() for text in texts for match in word_pattern.finditer(text or "")
    ]


def test_long_words_differing_at_any_position_have_distinct_hashes():
    words = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        *("a" * n + "b" + "a" * (39 - n) for n in range(40)),
        "a",
        "a\0",
    ]
    assert len(set(Words(pa.array(words)).hashes())) == len(words)


def test_chunks_respect_size_limits_and_cover_all_texts():
    texts = pa.array(
        [
            "x" * (CHUNK_BYTES + 1),
            *[None] * (CHUNK_TEXTS + 1),
            *["y" * (CHUNK_BYTES // 2)] * 3,
        ]
    )
    assert [chunk.stop - chunk.start for chunk in chunk_slices(texts)] == [
        1,
        CHUNK_TEXTS,
        3,
        1,
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24))))
def test_component_label_is_minimum_node_id(edges):
    labels = label_components(25, *np.array(edges, int).reshape(-1, 2).T)
    assert labels.tolist() == reference_component_ids(list(range(25)), edges)
