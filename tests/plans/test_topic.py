"""Tests for publishing events to a topic."""

import json

import pytest

from smeltery.plans.topic.publish import (
    publish_events,
    topic_table,
    topic_publish_by_session,
)
from smeltery.sources.events import SHOP_EVENT_SCHEMA, SHOP_FIELDS
from smeltery.streaming.sql import STREAM_EVENT_DEDUP
from tests.support import (
    assert_same_table,
    crash_before_commit,
    frame,
    records,
    rows,
    run_sql,
    utc,
)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_every_event_is_published_once_and_unchanged(request, large, tables):
    data_dir = request.getfixturevalue(tables)
    published_df = topic_publish_by_session(large, data_dir)
    deduplicated_events = run_sql(data_dir, STREAM_EVENT_DEDUP).drop("enqueued_at")
    assert_same_table(published_df.select(*SHOP_FIELDS).toArrow(), deduplicated_events)
    for event in records(published_df):
        payload = json.loads(event.pop("value_text"))
        assert event.pop("key_text") == event["session_id"]
        assert (
            tuple(payload) == SHOP_FIELDS
            and {**payload, "event_time": utc(payload["event_time"])} == event
        )


def test_session_partition_is_stable_across_batches_and_restarts(spark, tmp_path):
    topic_path = f"{tmp_path}/topic"
    events = [
        {"event_id": str(n), "session_id": f"s{n % 9}" if n % 3 else None}
        for n in range(90)
    ]
    publish_events(frame(spark, SHOP_EVENT_SCHEMA, events[:40]), topic_path, batch=0)
    with crash_before_commit("topic"):
        publish_events(
            frame(spark, SHOP_EVENT_SCHEMA, events[40:]), topic_path, batch=1
        )
    for _ in range(2):
        publish_events(
            frame(spark, SHOP_EVENT_SCHEMA, events[40:]), topic_path, batch=1
        )
    key_partition_counts = rows(
        topic_table(spark, topic_path).read(), "key", "partition"
    )
    assert key_partition_counts.total() == 90
    assert (
        sum(key is not None for key, _ in key_partition_counts)
        == 6
        < sum(key is None for key, _ in key_partition_counts)
    )
