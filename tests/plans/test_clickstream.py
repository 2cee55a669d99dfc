"""Tests for clickstream exports, estimates and models, using round trips, reference code and held-out sessions."""

import json
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, product
from statistics import mean

import pytest

from smeltery.plans.clickstream import propensity
from smeltery.plans.clickstream.journeys import (
    get_top_paths,
    purchase_reach_probability,
)
from smeltery.plans.clickstream.silver import (
    CLICK_EVENT_SCHEMA,
    clean_events,
    clickstream_jsonl_export,
)
from smeltery.plans.clickstream.traffic import approx_distinct_visitors
from smeltery.sources.datasets import load
from tests.support import assert_rows, by_key, frame, records, rows, utc


def clicks(spark, **sessions):
    """Build a DataFrame of session events one second apart. Each step is an event type or a dict of column values."""
    data = [
        {
            "session_id": session,
            "event_id": f"{session}{index}",
            "event_time": utc("2026-06-01") + timedelta(seconds=index),
            **({"event_type": step} if isinstance(step, str) else step),
        }
        for session, steps in sessions.items()
        for index, step in enumerate(steps)
    ]
    return frame(spark, CLICK_EVENT_SCHEMA, data)


def reference_sessions(events):
    sessions = defaultdict(list)
    deduplicated = {event["event_id"]: event for event in records(events)}
    for event in sorted(
        deduplicated.values(),
        key=lambda event: (event["event_time"], event["event_id"]),
    ):
        sessions[event["session_id"]].append(event)
    return sessions


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_jsonl_export_round_trips(request, large, tables):
    data_dir = request.getfixturevalue(tables)
    events = load(large, data_dir, "clickstream_events")
    exported = clickstream_jsonl_export(large, data_dir)
    assert rows(exported.drop("line")) == rows(events)
    for record in records(exported):
        parsed = json.loads(record.pop("line"))
        assert (
            list(parsed) == events.columns
            and {**parsed, "event_time": utc(parsed["event_time"])} == record
        )


def test_cart_events_forward_fill_last_clicked_product(spark):
    steps = [
        "add_to_cart",
        {"event_type": "product_click", "product_id": "pen"},
        {"event_type": "product_click", "product_id": ""},
        "page_view",
        {"event_type": "purchase", "product_id": "", "price": 20.125, "quantity": 1},
    ]
    events = clicks(spark, s=steps, t=["purchase"])
    cleaned = clean_events(events.union(events)).filter("product_id IS NOT NULL")
    assert_rows(
        cleaned.select("event_id", "product_id", "product_filled", "total_value"),
        [("s1", "pen", False, None), ("s4", "pen", True, 20.13)],
    )


@pytest.mark.parametrize("places", [2, 10])
def test_long_paths_are_not_truncated_at_any_rank(large, places):
    crawl = ["a", "b", "c"] * 100
    sessions = {
        "p": crawl,
        "q": crawl,
        "r": crawl[::-1],
        "s": crawl[1:],
        "t": ["z"],
        "u": ["z"],
        "v": ["y", "z"],
    }
    counts = Counter(">".join(steps) for steps in sessions.values())
    ranked = sorted(counts, key=lambda path: (-counts[path], path))[:places]
    assert_rows(
        get_top_paths(clicks(large, **sessions), places, long_path=20),
        [
            (rank, path, counts[path], counts[path] / 7)
            for rank, path in enumerate(ranked, 1)
        ],
    )


def test_purchase_probabilities_match_empirical_markov_chain(large, odd_dir):
    transitions = defaultdict(list)
    for events in reference_sessions(
        load(large, odd_dir, "clickstream_events")
    ).values():
        source = events[0]["traffic_source"]
        for step, next_step in pairwise(
            [*[event["event_type"] for event in events], None]
        ):
            transitions[source, step].append((source, next_step))
    probs = Counter()
    for _ in range(1000):
        for state, next_states in transitions.items():
            probs[state] = (
                1
                if state[1] == "purchase"
                else sum(probs[step] for step in next_states) / len(next_states)
            )
    actual = {
        row[:2]: row[2:] for row in rows(purchase_reach_probability(large, odd_dir))
    }
    assert actual == {
        state: (len(transitions[state]), pytest.approx(probs[state]))
        for state in transitions
    }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_visitor_estimates_are_within_tolerance(request, large, tables):
    data_dir = request.getfixturevalue(tables)
    events = records(load(large, data_dir, "clickstream_events"))
    estimates = records(approx_distinct_visitors(large, data_dir))
    assert sorted(row["date"] for row in estimates) == sorted(
        {event["event_time"].date() for event in events}
    )
    for row, (days, suffix), entity in product(
        estimates, [(1, "s"), (7, "s_7d")], ["user", "session"]
    ):
        ids = {
            event[f"{entity}_id"]
            for event in events
            if 0 <= (row["date"] - event["event_time"].date()).days < days
        }
        assert row[entity + suffix] == pytest.approx(len(ids - {None}), rel=0.03, abs=1)


def test_propensity_model_ranks_holdout_sessions(spark, sample_dir):
    scored = rows(propensity.purchase_propensity_model(spark, sample_dir))
    expected = {
        session: any(event["event_type"] == "purchase" for event in events)
        for session, events in reference_sessions(
            load(spark, sample_dir, "clickstream_events")
        ).items()
        if events[0]["event_time"] >= propensity.TRAINING_CUTOFF
        and any(event["event_type"] == "product_click" for event in events)
    }
    positives, negatives = (
        [score for _, purchased, score in scored if purchased is label]
        for label in (True, False)
    )
    assert {session: purchased for session, purchased, _ in scored} == expected
    assert (
        mean(
            (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
        )
        >= 0.65
    )
    assert mean(positives + negatives) == pytest.approx(
        mean(expected.values()), abs=0.1
    )
    assert rows(propensity.purchase_propensity_model(spark, sample_dir)) == scored


def test_events_after_first_click_do_not_leak_into_scores(spark, tmp_path):
    first_click = {"event_type": "product_click", "device": "mobile", "price": 100.0}
    later = [
        {
            **first_click,
            "device": "tablet",
            "price": 700.0,
            "product_category": "books",
        },
        "purchase",
    ]
    events = clicks(
        spark,
        left=[first_click],
        bought=[first_click, *later],
        blank=["product_click"],
        idle=["page_view"],
    )
    features = propensity.build_first_click_features(events)
    propensity.train_propensity_model(features, f"{tmp_path}/model")
    scores = by_key(
        propensity.score_sessions(features, f"{tmp_path}/model"), "session_id", "score"
    )
    assert set(scores) == {"left", "bought", "blank"}
    assert 0 < scores["blank"] < scores["left"] == scores["bought"] < 1
