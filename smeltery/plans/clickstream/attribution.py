"""Multi-touch attribution of purchases to the traffic sources of the sessions that preceded them.

A purchase's touchpoints are its own session and the buyer's other sessions in the preceding week.
Joining purchases to all of a buyer's sessions would be quadratic for a shared user ID, so that join
is avoided. Instead, running counts give the number of touchpoints per purchase, and running sums
give the revenue attributed to a session from each day's purchases.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import add_duration, utc_date
from smeltery.operators.joins import skew_join
from smeltery.operators.sizing import materialize, materialize_if_needed
from smeltery.operators.windows import (
    SplitWindow,
    first_after,
    last_before,
    sum_after,
    sum_before,
)
from smeltery.plans.clickstream.events import first_event, is_event_type
from smeltery.sources.datasets import load

LOOKBACK_DAYS = 7
ATTRIBUTION_METRICS = {
    "touches": "bigint",
    "first_revenue": "double",
    "last_revenue": "double",
    "linear_revenue": "double",
}


def attribute_purchases(
    events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Sum touchpoints and first-touch, last-touch and linear revenue per UTC purchase ``date`` and ``traffic_source``."""
    if lookback_days < 1:
        raise ValueError("the lookback must be at least one day")
    entry_events = events.groupBy("session_id").agg(
        first_event("user_id", "traffic_source").alias("entry")
    )
    has_user_id = F.col("entry.user_id") != ""
    # Treat each anonymous session as a separate buyer.
    buyer = (
        F.when(has_user_id, F.array("entry.user_id"))
        .otherwise(F.array(F.lit(""), "session_id"))
        .alias("buyer")
    )
    session_start = F.col("entry.event_time").alias("start")
    sessions = materialize(
        entry_events.select(buyer, "session_id", "entry.traffic_source", session_start)
    )
    purchase_events = (
        events.filter(is_event_type("purchase"))
        .select("event_id", "session_id", "event_time", "total_value")
        .distinct()
    )
    purchases = materialize(
        skew_join(purchase_events.fillna(0, "total_value"), sessions, ["session_id"])
    )
    sessions = materialize_if_needed(
        skew_join(
            sessions, purchases.select("buyer").distinct(), ["buyer"], "left_semi"
        )
    )
    purchases = materialize(
        _with_touchpoints(purchases, sessions, timedelta(lookback_days))
    )

    revenue = F.col("total_value")
    attributions = [
        _select_attribution_metrics(purchases, "first_source", first_revenue=revenue),
        _select_attribution_metrics(purchases, "last_source", last_revenue=revenue),
        _select_attribution_metrics(
            purchases.filter("began_earlier"),
            "traffic_source",
            touches=F.lit(1),
            linear_revenue=F.col("share"),
        ),
        _attribute_session_revenue(sessions, purchases, lookback_days),
    ]
    by_source = reduce(DataFrame.union, attributions).groupBy("date", "traffic_source")
    return by_source.agg(
        *[F.sum(name).alias(name) for name in ATTRIBUTION_METRICS]
    ).filter("touches > 0")


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily first-touch, last-touch and linear attribution per traffic source, with a 7-day lookback."""
    return attribute_purchases(load(spark, data_dir, "clickstream_events"))


def _with_touchpoints(
    purchases: DataFrame, sessions: DataFrame, lookback: timedelta
) -> DataFrame:
    """Add each purchase's first and last source and ``share`` per touchpoint, computed at its lookback boundaries."""
    lookback_ends = purchases.selectExpr(
        "buyer", "event_time AS time", "1 AS turn", "event_id"
    )
    lookback_starts = lookback_ends.withColumns(
        {"time": add_duration("time", -lookback), "turn": F.lit(-1)}
    )
    session_starts = sessions.selectExpr(
        "buyer",
        "start time",
        "0 turn",
        "session_id event_id",
        "struct(traffic_source) touch",
    )
    timeline = lookback_starts.union(lookback_ends).unionByName(
        session_starts, allowMissingColumns=True
    )
    touchpoint = F.col("touch")
    boundary_sign = F.col("turn")
    windowed = SplitWindow.fit(timeline, ["buyer"], ["time", "turn", "event_id"]).scan(
        timeline,
        begun=sum_before((boundary_sign == 0).cast("int")),
        following=first_after(touchpoint),
        latest=last_before(touchpoint),
    )
    lookback_stats = (
        windowed.filter(boundary_sign != 0)
        .groupBy("event_id")
        .agg(
            F.sum(boundary_sign * F.col("begun")).alias("within"),
            F.min_by("following.traffic_source", boundary_sign).alias("first_within"),
            F.max_by("latest.traffic_source", boundary_sign).alias("last_within"),
        )
    )
    # A purchase's own session counts as a touchpoint even if it started before the lookback window.
    started_before_lookback = F.col("start") < add_duration("event_time", -lookback)
    session_source = F.col("traffic_source")
    return purchases.join(lookback_stats, "event_id").withColumns(
        {
            "date": utc_date("event_time"),
            "began_earlier": started_before_lookback,
            "first_source": F.when(started_before_lookback, session_source).otherwise(
                F.col("first_within")
            ),
            "last_source": F.when(F.col("within") == 0, session_source).otherwise(
                F.col("last_within")
            ),
            "share": F.col("total_value")
            / (F.col("within") + started_before_lookback.cast("int")),
        }
    )


def _attribute_session_revenue(
    sessions: DataFrame, purchases: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute daily touchpoints and linear revenue for each session.

    On its first day, a session is credited for purchases from its start onward. On later days, it is
    credited for purchases up to the end of its attribution window.
    """
    is_first_day = F.col("age") == 0
    share = F.col("share")
    session_days = sessions.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
    ).select(
        "buyer",
        F.date_add(utc_date("start"), "age").alias("date"),
        F.when(is_first_day, F.col("start"))
        .otherwise(add_duration("start", timedelta(lookback_days)))
        .alias("time"),
        F.when(is_first_day, -1).otherwise(1).alias("turn"),
        "traffic_source",
    )
    purchase_shares = purchases.selectExpr(
        "buyer", "date", "event_time AS time", "0 AS turn", "share"
    )
    timeline = session_days.unionByName(purchase_shares, allowMissingColumns=True)
    purchase_flag = share.isNotNull().cast("int")
    running_totals = SplitWindow.fit(
        timeline, ["buyer", "date"], ["time", "turn"]
    ).scan(
        timeline,
        later=sum_after(purchase_flag),
        earlier=sum_before(purchase_flag),
        to_come=sum_after(share),
        so_far=sum_before(share),
    )
    touchpoint_count = F.expr("if(turn < 0, later, earlier)")
    revenue = F.expr("if(turn < 0, to_come, so_far)")
    return _select_attribution_metrics(
        running_totals.filter("turn != 0"),
        "traffic_source",
        touches=touchpoint_count,
        linear_revenue=revenue,
    )


def _select_attribution_metrics(
    df: DataFrame, source_column: str, **metrics: Column
) -> DataFrame:
    metric_columns = [
        metrics.get(name, F.lit(0)).cast(data_type).alias(name)
        for name, data_type in ATTRIBUTION_METRICS.items()
    ]
    return df.select(
        "date", F.col(source_column).alias("traffic_source"), *metric_columns
    )
