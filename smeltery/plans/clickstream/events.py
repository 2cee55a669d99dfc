"""Clickstream event types, and helpers to deduplicate events and order them within sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.windows import WindowScan, SplitWindow

# Event types: the funnel steps in order from landing to purchase, plus cart abandonment.
FUNNEL = ("page_view", "product_click", "add_to_cart", "checkout_start", "purchase")
EVENT_TYPES = (*FUNNEL, "cart_abandon")

SESSION_ORDER = ("event_time", "event_id")


def is_event_type(*event_types: str) -> Column:
    """Return whether ``event_type`` exactly matches one of ``event_types``."""
    return F.col("event_type").isin(*event_types)


def session_window(events: DataFrame) -> SplitWindow:
    """Build a window over each session's ordered events, slicing oversized sessions such as a crawler's."""
    return SplitWindow.fit(events, ["session_id"], SESSION_ORDER)


def get_session_steps(
    events: DataFrame, *columns: str, **scans: WindowScan
) -> DataFrame:
    """Return deduplicated events with their session ID, sort keys, type, ``columns`` and per-session ``scans``.

    Redelivered events are exact duplicates. A single shuffle removes them and co-locates each
    session's events, so a subsequent per-session aggregation has little left to shuffle.
    """
    window = session_window(events)
    steps = window.distinct(
        events.select(
            *dict.fromkeys(["session_id", *SESSION_ORDER, "event_type", *columns])
        )
    )
    return window.scan(steps, **scans) if scans else steps


def first_event(*columns: str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the sort keys and ``columns`` of the first event, or the first matching ``where``."""
    event = F.struct(*SESSION_ORDER, *columns)
    return F.min(event if where is None else F.when(where, event))
