"""Classify captures against the blocklists and allowlists in effect when each page was fetched.

Sites change ownership, so the current list says little about an old capture. Each list is therefore
a change log with ``list_name``, ``pattern``, ``action`` (block, allow or remove), ``dated_at``
and ``expires_at``. The pattern ``example.com`` matches that host and its subdomains, and
``example.com/a/b`` matches their pages at and below that path.

All logic uses column expressions. Hosts that dominate the crawl are split into time ranges to limit skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.names import quoted
from smeltery.operators.dedup import greatest_per_key
from smeltery.operators.joins import as_of_join, skew_join
from smeltery.operators.sizing import materialize
from smeltery.operators.windows import SplitWindow, first_after

# In ascending precedence, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = (
    "blocked",
    "active_entries",
    "list_name",
    "pattern",
    "valid_from",
    "valid_to",
)

_ENTRY_KEY = ["pattern", "list_name"]
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each list's ``action`` per ``pattern``, from ``valid_from`` to ``valid_to`` (exclusive, null if open).

    An entry is valid until it expires or the list's next entry for that pattern supersedes it. Among
    otherwise equal entries, the latest expiry is kept. Entries without a date, a host or a known
    action are ignored, and a null ``list_name`` defaults to the empty string.
    """
    action = F.lower(F.trim("action"))
    labels = _host_labels(F.col("pattern"))
    segments = _path_segments(F.col("pattern"))
    valid_entries = entries.filter(
        F.col("dated_at").isNotNull() & action.isin(*ACTIONS) & (F.size(labels) > 0)
    ).select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        _format_pattern(labels, segments).alias("pattern"),
        F.size(labels).alias("labels"),
        F.size(segments).alias("segments"),
        action.alias("action"),
        F.array_position(F.lit(list(ACTIONS)), action).alias("precedence"),
        F.col("dated_at").alias("valid_from"),
        F.col("expires_at").isNull().alias("endless"),
        "expires_at",
    )
    tiebreakers = ["precedence", "endless", "expires_at"]
    changes = materialize(
        greatest_per_key(valid_entries, [*_ENTRY_KEY, "valid_from"], tiebreakers)
    )
    window = SplitWindow.fit(changes, _ENTRY_KEY, ["valid_from"])
    return (
        window.scan(changes, replaced_at=first_after(F.col("valid_from")))
        .withColumn("valid_to", F.least("replaced_at", "expires_at"))
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
        .select(
            "list_name",
            "pattern",
            "labels",
            "segments",
            "action",
            "valid_from",
            "valid_to",
        )
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``VERDICT_COLUMNS`` based on each row's ``url`` and ``fetched_at``, replacing columns of the same name.

    Of the ``active_entries`` matching the URL at fetch time, the most specific takes precedence:
    longest host, then longest path, then block over allow. Scheme, user, port, query and fragment
    are ignored, and hosts are case-insensitive. Rows with no matching entry, or with a null URL or
    fetch time, are not blocked. Duplicate rows are preserved.
    """
    intervals = materialize(validity_intervals(entries))
    max_labels, max_segments = (
        intervals.agg(F.max("labels"), F.max("segments")).fillna(1).first()
    )
    capture_keys = captures.select("url", "fetched_at")
    candidate_patterns = _covering_patterns(F.col("url"), max_labels, max_segments)
    candidates = materialize(
        capture_keys.dropna()
        .distinct()
        .withColumn("pattern", F.explode(candidate_patterns))
    )
    matches = skew_join(
        candidates, intervals.select(*_ENTRY_KEY).distinct(), ["pattern"]
    )
    as_of_matches = as_of_join(
        matches, intervals, _ENTRY_KEY, "fetched_at", "valid_from"
    )
    is_blocked = (F.col("action") == "block").alias("blocked")
    most_specific = F.max(
        F.struct(
            "labels",
            "segments",
            is_blocked,
            "list_name",
            "pattern",
            "valid_from",
            "valid_to",
        )
    )
    verdicts = (
        as_of_matches.filter(
            "valid_from IS NOT NULL AND (valid_to IS NULL OR fetched_at < valid_to)"
        )
        .groupBy(*capture_keys.columns)
        .agg(most_specific.alias("entry"), F.count("*").alias("active_entries"))
    )
    passthrough = F.struct(*map(quoted, captures.drop(*VERDICT_COLUMNS).columns)).alias(
        "row"
    )
    return skew_join(
        captures.select(*capture_keys.columns, passthrough),
        verdicts,
        capture_keys.columns,
        "left",
    ).select(
        "row.*",
        F.coalesce("entry.blocked", F.lit(False)).alias("blocked"),
        F.coalesce("active_entries", F.lit(0)).alias("active_entries"),
        *[f"entry.{name}" for name in VERDICT_COLUMNS[2:]],
    )


def _host_labels(url: Column) -> Column:
    host = F.regexp_replace(
        F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"^\*\.", ""
    )
    return F.array_remove(F.split(host, r"\."), "")


def _path_segments(url: Column) -> Column:
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    return F.array_remove(F.split(F.coalesce(F.try_url_decode(path), path), "/"), "")


def _format_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every combination of host suffix and path prefix, up to the longest found in any list."""

    def expand_patterns(url_parts: Column) -> Column:
        labels = url_parts["labels"]
        segments = url_parts["segments"]
        host_lengths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
        path_lengths = F.sequence(
            F.lit(0), F.least(F.size(segments), F.lit(max_segments))
        )

        def expand_path_prefixes(host_length: Column) -> Column:
            host_suffix = F.slice(labels, -host_length, host_length)
            return F.transform(
                path_lengths,
                lambda depth: _format_pattern(host_suffix, F.slice(segments, 1, depth)),
            )

        return F.when(
            F.size(labels) > 0,
            F.flatten(F.transform(host_lengths, expand_path_prefixes)),
        )

    parsed_url = F.struct(
        _host_labels(url).alias("labels"), _path_segments(url).alias("segments")
    )
    return F.transform(F.array(parsed_url), expand_patterns)[0]
