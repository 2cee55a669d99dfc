"""Session path analysis: event transitions, purchase probabilities and the most common paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.times import seconds_between
from smeltery.operators.joins import skew_join
from smeltery.operators.markov import reach_probability
from smeltery.operators.sizing import materialize, materialize_if_needed
from smeltery.operators.windows import first_after, first_before
from smeltery.plans.clickstream.events import SESSION_ORDER, get_session_steps
from smeltery.sources.datasets import load

STEP_SEPARATOR = ">"
LONG_PATH_CHARACTERS = 10_000


def build_transition_matrix(events: DataFrame) -> DataFrame:
    """Compute each transition's count, probability and mean duration. A null ``to_type`` marks the session's end."""
    steps = get_session_steps(
        events, next=first_after(F.struct("event_type", "event_time"))
    )
    counts = steps.groupBy(
        F.col("event_type").alias("from_type"),
        F.col("next.event_type").alias("to_type"),
    ).agg(
        F.count("*").alias("transitions"),
        F.avg(seconds_between("event_time", "next.event_time")).alias("mean_seconds"),
    )
    probability = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_type")
    )
    return counts.select(
        "from_type",
        "to_type",
        "transitions",
        probability.alias("probability"),
        "mean_seconds",
    )


def compute_purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability of reaching a purchase from each event type, using a Markov chain per entry source."""
    event_source = F.struct("traffic_source")
    steps = get_session_steps(
        events,
        "traffic_source",
        entry=first_before(event_source),
        next_state=first_after(F.col("event_type")),
    )
    entry_source = F.coalesce("entry", event_source)["traffic_source"].alias(
        "traffic_source"
    )
    transitions = steps.groupBy(
        entry_source, F.col("event_type").alias("state"), "next_state"
    ).count()
    return reach_probability(transitions, "traffic_source", "purchase").toDF(
        "traffic_source", "event_type", "event_count", "probability"
    )


def get_top_paths(
    events: DataFrame, top_n: int = 20, long_path: int = LONG_PATH_CHARACTERS
) -> DataFrame:
    """Return the exact ``top_n`` full paths by session count, breaking ties by path in ascending order.

    A crawler's path may not fit in memory, but it rarely needs to be built. Identical paths have
    the same length, so the number of sessions with a given path length is an upper bound on the
    count of any such path. Short paths are ranked first, and a long path is built only if its
    upper bound could put it in the top N.
    """
    steps = materialize_if_needed(get_session_steps(events))
    path_lengths = steps.groupBy("session_id").agg(
        F.sum(F.length("event_type") + len(STEP_SEPARATOR)).alias("length")
    )
    long_sessions = materialize(path_lengths.filter(F.col("length") > long_path))
    order_by = [F.desc("sessions"), F.asc("path")]

    short_steps = skew_join(steps, long_sessions, ["session_id"], "left_anti")
    top_short_paths = materialize(
        _count_paths(_concat_path(short_steps, ["session_id"]))
        .orderBy(*order_by)
        .limit(top_n)
    )

    count_threshold = top_short_paths.agg(
        F.when(F.count("*") == top_n, F.min("sessions")).otherwise(0)
    ).scalar()
    candidate_lengths = (
        long_sessions.groupBy("length")
        .count()
        .filter(F.col("count") >= count_threshold)
    )
    candidate_sessions = long_sessions.join(candidate_lengths, "length", "left_semi")
    partial_paths = _concat_path(
        skew_join(steps, candidate_sessions, ["session_id"], "left_semi"),
        ["session_id", "_slice"],
    )
    long_paths = _count_paths(
        _concat_path(partial_paths, ["session_id"], ["_slice"], "path")
    )

    total_sessions = events.agg(F.count_distinct("session_id")).scalar()
    return (
        top_short_paths.unionByName(long_paths)
        .orderBy(*order_by)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*order_by)).alias("place"),
            "path",
            "sessions",
        )
        .withColumn("share", F.col("sessions") / total_sessions)
    )


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed transition matrix of session events."""
    return build_transition_matrix(load(spark, data_dir, "clickstream_events"))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each event type eventually leads to a purchase, per traffic source."""
    return compute_purchase_probabilities(load(spark, data_dir, "clickstream_events"))


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common full session paths."""
    return get_top_paths(load(spark, data_dir, "clickstream_events"))


def _concat_path(
    segments: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = SESSION_ORDER,
    value_column: str = "event_type",
) -> DataFrame:
    sorted_segments = F.sort_array(F.collect_list(F.struct(*order_by, value_column)))
    return segments.groupBy(*keys).agg(
        F.array_join(sorted_segments[value_column], STEP_SEPARATOR).alias("path")
    )


def _count_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("path").agg(F.count("*").alias("sessions"))
