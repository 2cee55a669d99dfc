"""Test medians, frequent values and Markov chains against pure Python reference implementations."""

import random
from collections import Counter
from itertools import pairwise
from statistics import median
from unittest.mock import patch

import pytest

from smeltery.operators import markov
from smeltery.operators.frequent import frequent_values
from smeltery.operators.markov import reach_probability
from smeltery.operators.medians import exact_median
from tests.support import by_key, frame, rows


@pytest.mark.parametrize("session", ["spark", "large"])
def test_medians_are_exact(request, session):
    rng = random.Random(6)
    groups = {
        "hot": rng.choices(range(999), k=800),
        None: [1, 1, 2, 2],
        "one": [5],
        "odd": [1, 7, 7],
        "none": [],
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = frame(request.getfixturevalue(session), "key string, value int", data)
    expected = {key: median(values) for key, values in groups.items() if values}
    assert (
        by_key(exact_median(df, ["key"], "value", "median"), "key", "median")
        == expected
    )


def test_finds_frequent_values_in_high_cardinality_columns(spark):
    df = spark.range(100_000, numPartitions=70).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END AS a",
        "CASE WHEN id < 1000 THEN 0 WHEN id < 50000 THEN id END AS b",
    )
    exact_counts = {
        (column, value): count
        for column in "ab"
        for (value,), count in rows(df, column).items()
    }
    actual = {
        (column, value): stats
        for column, value, *stats in rows(frequent_values(df, ["a", "b"], 0.01))
    }
    assert set(actual) == {("a", -1), ("a", -3), ("b", 0)}
    assert all(
        abs(estimate - exact_counts[key]) <= 250 and total == 100_000
        for key, (estimate, total) in actual.items()
    )


def reference_state_probabilities(counts):
    visits = Counter(state for state, _ in counts.elements())
    probs = {}
    for _ in range(5000):
        next_probs = {
            s: sum(
                n * probs.get(dst, 0) for (src, dst), n in counts.items() if src == s
            )
            / visits[s]
            for s in visits
        }
        probs = {
            state: 1 if state == "goal" else prob for state, prob in next_probs.items()
        }
    return {
        state: (visits[state], pytest.approx(prob, rel=1e-9, abs=0))
        for state, prob in probs.items()
    }


@pytest.mark.parametrize("block_states", [1000, 2])
def test_reach_probability_matches_reference_across_block_sizes(spark, block_states):
    walks = {
        None: [
            ["a", "a", "b", "goal", "c"],
            ["a", "b", "a"],
            ["trap"] * 50,
            *[["a"], ["b", "goal"], ["b"]] * 100,
        ],
        "cycle": [["a", "b"] * 20 + ["goal"], ["b"]],
        "hopeless": [["a", "b", "a"]],
    }
    counts = {
        chain: Counter(
            transition
            for walk in walks[chain]
            for transition in pairwise([*walk, None])
        )
        for chain in walks
    }
    data = [
        (chain, *transition, count)
        for chain in counts
        for transition, count in counts[chain].items()
    ]
    transitions_df = frame(
        spark, "chain string, state string, next_state string, count bigint", data
    )
    actual = rows(reach_probability(transitions_df, "chain", "goal", block_states))
    for chain in walks:
        assert {
            row[1]: row[2:] for row in actual if row[0] == chain
        } == reference_state_probabilities(counts[chain])


def test_large_cyclic_chain_is_solved_in_few_passes(spark):
    walks = [
        ["a", "b"] * 500 + [f"good {n}" for n in range(1500)] + ["goal"],
        ["b", *map(str, range(1500))],
    ]
    counts = Counter(
        transition for walk in walks for transition in pairwise([*walk, None])
    )
    data = [("only", *transition, count) for transition, count in counts.items()]
    transitions_df = frame(
        spark, "chain string, state string, next_state string, count bigint", data
    )
    with patch.object(markov, "_exits", wraps=markov._exits) as exits_spy:
        probs = by_key(
            reach_probability(transitions_df, "chain", "goal"), "state", "probability"
        )
    expected = {
        state: 0.5 if state in "ab" else int(state[0] == "g") for state, _ in counts
    }
    assert probs == pytest.approx(expected, rel=1e-9)
    assert exits_spy.call_count <= 3
