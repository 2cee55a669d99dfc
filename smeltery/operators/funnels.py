"""Funnel analysis: session conversion through any ordered list of event types."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import skew_join
from smeltery.operators.sizing import materialize, materialize_if_needed


def first_step_times(events_df: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return a ``firsts`` array per ``session_id`` with the earliest ``event_time`` of each step."""
    first_times = [
        F.min(F.when(F.col("event_type") == step, F.col("event_time")))
        for step in steps
    ]
    return events_df.groupBy("session_id").agg(F.array(*first_times).alias("firsts"))


def funnel(events_df: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return session counts and conversion rates for each step.

    ``sessions`` counts sessions with this step and all earlier steps, in any order. ``missing_sessions``
    counts those with this step but not the previous one, and ``out_of_order_sessions`` those where
    this step first occurs before the previous one.
    """
    times = [F.col("firsts")[i] for i in range(len(steps))]
    time_pairs = list(zip([times[0], *times], times))
    conditions = {
        "sessions": accumulate([time.isNotNull() for time in times], and_),
        "missing_sessions": [
            previous.isNull() & time.isNotNull() for previous, time in time_pairs
        ],
        "out_of_order_sessions": [time < previous for previous, time in time_pairs],
    }
    counts = [
        F.array(*map(F.count_if, step_conditions)).alias(name)
        for name, step_conditions in conditions.items()
    ]
    steps_df = (
        first_step_times(events_df, steps)
        .agg(*counts)
        .select("*", F.posexplode(F.lit(list(steps))).alias("index", "step"))
    )
    session_count = F.get("sessions", "index")
    return steps_df.select(
        (F.col("index") + 1).alias("step_no"),
        "step",
        *[F.get(name, "index").alias(name) for name in conditions],
        F.try_divide(session_count, F.get("sessions", F.col("index") - 1)).alias(
            "share_of_previous"
        ),
        F.try_divide(session_count, F.get("sessions", 0)).alias("share_of_first"),
    )


def ordered_funnel(events_df: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Extend ``funnel`` with ``ordered_sessions``: those completing all steps so far in non-decreasing time order."""
    step_events_df = events_df.filter(F.col("event_type").isin(*steps))
    events_df = materialize(
        step_events_df.select("session_id", "event_type", "event_time")
    )
    counts = [
        completed_df.agg(F.count("*")).scalar()
        for completed_df in _step_completion_times(events_df, steps)
    ]
    return funnel(events_df, steps).withColumn(
        "ordered_sessions", F.element_at(F.array(*counts), F.col("step_no"))
    )


def _step_completion_times(
    events_df: DataFrame, steps: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield each step's earliest completion time per session. Greedy matching never rules out a later step."""
    completed_df = None
    for step in steps:
        candidates_df = events_df.filter(F.col("event_type") == step)
        if completed_df is not None:
            candidates_df = skew_join(
                candidates_df, completed_df, ["session_id"]
            ).filter("event_time >= passed_at")
        completed_df = materialize_if_needed(
            candidates_df.groupBy("session_id").agg(
                F.min("event_time").alias("passed_at")
            )
        )
        yield completed_df
