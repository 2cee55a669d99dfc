"""Spark session configuration and a helper for running independent actions concurrently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These control the storage format of data and streaming state, so writers apply them in any session.
STORAGE_SETTINGS = {
    # The default, INT96, has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # RocksDB keeps streaming state on disk, so it can grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_SETTINGS = {
    **STORAGE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # If every build-side partition is this small, use a shuffled hash join to avoid sorting the larger side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 partitions Spark averages shuffle block sizes, which prevents skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Jobs that run repeatedly generate more stages than the default codegen cache of 100 entries can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_active_contexts: Counter[tuple[SparkSession, str]] = Counter()
_active_contexts_lock = Lock()


def build_session(
    app_name: str = "smeltery", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def storage_settings(
    spark: SparkSession, settings: Mapping[str, str] = STORAGE_SETTINGS
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, until the last context using them exits."""
    with _active_contexts_lock:
        applied_keys = [
            key
            for key in settings
            if _active_contexts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _active_contexts[spark, key] += 1
    try:
        yield
    finally:
        with _active_contexts_lock:
            for key in applied_keys:
                _active_contexts[spark, key] -= 1
                if not _active_contexts[spark, key]:
                    del _active_contexts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so cores do not sit idle while one finishes its last tasks."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
