"""Test tokenization against the reference tokenizer and sequence packing against exhaustive search."""

import os
import random
import subprocess
import sys
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from smeltery.llm import tokens
from smeltery.llm.bins import best_fit_decreasing, bin_count_lower_bound
from smeltery.llm.packing import summarize_partitions, pack, build_sequences
from smeltery.llm.tokens import Encoder, tokenize_to_pieces
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows, frame, records, rows


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def optimum(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    candidates = [
        (*loads[:n], load + lengths[0], *loads[n + 1 :])
        for n, load in enumerate([*loads, 0])
    ]
    return min(
        optimum(lengths[1:], capacity, tuple(sorted(new_loads)))
        for new_loads in candidates
        if max(new_loads) <= capacity
    )


def validate_and_count_sequences(placements, capacity):
    """Count the sequences in (sequence_id, offset, length) rows, asserting each is contiguous and within capacity."""
    pieces_by_sequence = defaultdict(list)
    for sequence_id, *piece in placements:
        pieces_by_sequence[sequence_id].append(piece)
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(pieces_by_sequence)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity), max_size=8), st.just(capacity)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    lengths = np.array(case[0], int)
    capacity = case[1]
    num_bins = validate_and_count_sequences(
        zip(*best_fit_decreasing(lengths, capacity), lengths), capacity
    )
    assert (
        lengths.sum() / capacity
        <= bin_count_lower_bound(lengths, capacity)
        <= optimum(tuple(case[0]), capacity)
        <= num_bins
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([34] * 9), 100) == 5
    assert bin_count_lower_bound(np.array([70] * 4 + [31] * 3), 100) == 5


def test_best_fit_assigns_item_to_fullest_bin_that_fits():
    assert best_fit_decreasing(np.array([1, 4, 5, 7]), 10)[0].tolist() == [1, 1, 1, 0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_TOKENS", 3000)
    rng = random.Random(0)
    fragments = [
        *" \n\x0b\x1c\xa0\u0301'.ΣİJ\u030c7e",
        "'s",
        "Word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "\U0001f600",
        "李",
    ]
    encoder = Encoder(Path(tokenizer_path(name)).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for texts in [
        [None],
        *(["".join(rng.choices(fragments, k=40)) for _ in range(30)] for _ in range(9)),
        EDGE_CASE_TEXTS,
    ]:
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == list(
            map(len, expected)
        )


def test_encoder_starts_no_threads(monkeypatch):
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    script = (
        "import os, sys; from smeltery.llm.tokens import Encoder; before = set(os.listdir('/proc/self/task')); "
        "Encoder(open(sys.argv[1], encoding='utf-8').read()); print(len(set(os.listdir('/proc/self/task')) - before))"
    )
    new_thread_count = subprocess.check_output(
        [sys.executable, "-c", script, tokenizer_path()], cwd=Path(__file__).parents[2]
    )
    assert int(new_thread_count) == 0


def test_arrow_batch_bytes_are_bounded_during_packing(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"length": [len(batch)], "batch_bytes": [batch.nbytes]}
            )

    texts = spark.range(400, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 50000) AS text"
    )
    batch_stats = records(
        pack(texts.mapInArrow(measure_batches, "length bigint, batch_bytes bigint"))
    )
    assert (
        sum(row["length"] for row in batch_stats) == 400
        and max(row["batch_bytes"] for row in batch_stats) < 3 * 2**20
    )


def test_packed_sequences_preserve_all_document_tokens(spark):
    rng = random.Random(1)
    data = with_edge_case_rows(
        [
            *(generate_text(rng, rng.randrange(90)) for _ in range(60)),
            "a " * 63,
            "a " * 64,
        ]
    )
    packed = pack(
        tokenize_to_pieces(
            documents(spark, data), tokenizer_path(), end_id=1, capacity=64
        ),
        64,
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in records(build_sequences(packed))
    }
    placements = rows(
        packed, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    ).elements()
    actual = [
        (*row[:3], sequences[row[3]][row[4] : row[4] + row[5]].tolist())
        for row in placements
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenized = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in data
    ]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in tokenized
        for start in range(0, len(ids), 64)
    ]
    assert (
        sorted(actual, key=str) == sorted(expected, key=str)
        and max(map(len, sequences.values())) == 64
    )


def test_exchanging_pieces_between_partitions_reduces_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(15, 70, 1500)
    data = [(length, "extra", "extra") for length in lengths.tolist()]
    pieces = frame(spark, "length bigint, row_id string, offset string", data)
    sequence_counts = {}
    for exchanges in (0, 2):
        packed = pack(pieces, 100, partition_pieces=60, exchanges=exchanges)
        sequence_counts[exchanges] = validate_and_count_sequences(
            rows(packed, "sequence_id", "offset", "length").elements(), 100
        )
    assignments = rows(packed, "partition_id", "length", "row_id")
    assert sorted(row[1:] for row in assignments.elements()) == sorted(
        (length, "extra") for length in lengths
    )
    partition_stats = rows(summarize_partitions(packed))
    assert (
        sum(count for _, count, _ in partition_stats)
        == sequence_counts[2]
        < sequence_counts[0]
    )
    for partition_id, count, lower_bound in partition_stats:
        piece_lengths = [
            row[1] for row in assignments.elements() if row[0] == partition_id
        ]
        assert (
            count >= lower_bound == bin_count_lower_bound(np.array(piece_lengths), 100)
        )


def test_pack_leaves_invalid_lengths_unassigned_and_handles_empty_input(spark):
    pieces = frame(spark, "length int", [(None,), (0,), (11,), (10,)])
    assert_rows(
        pack(pieces, 10).select("length", "offset"),
        [(None, None), (0, None), (11, None), (10, 0)],
    )
    assert_rows(
        pack(tokenize_to_pieces(documents(spark, []), tokenizer_path(), end_id=1)), []
    )
