"""Detect and redact secrets and related credential components in text.

Strong patterns are reported on their own. Others, such as short passwords, usernames and hosts,
are common and only sensitive in combination: a secret near its identifier or endpoint. These
*weak* candidates are reported only if an interval join finds a complementary component nearby
in the same scope, which is a paragraph or a ``[section]`` of a configuration file.

Detection uses only column expressions and shuffles only candidate positions.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.names import quoted
from smeltery.llm.corpus import document_key
from smeltery.operators.sizing import materialize

MAX_PAIR_DISTANCE = 200
MASK = "[SECRET]"


class SecretPattern(NamedTuple):
    """A detection rule. Group 1 of ``regex`` captures the candidate and must end where the match ends.

    As a prefilter, a text must contain one of the ``hints`` substrings and match ``clue``, a cheaper regex, if set.
    """

    kind: str
    role: str
    regex: str
    hints: tuple[str, ...] = ("",)
    clue: str | None = None
    weak: bool = True
    least_length: int = 1


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
# List characters explicitly: Java uses a lookup table for single characters but tests ranges sequentially.
_BASE64 = f"{ascii_letters}{digits}+/"
# Skips shorter runs in a single pass; a plain search would restart at each of their characters.
_LONG_BASE64_RUN = rf"\A(?:[{_BASE64}]{{0,23}}+[^{_BASE64}])*+[{_BASE64}]{{24}}"


def _assignment_pattern(
    kind: str,
    role: str,
    name_regex: str,
    value_regex: str,
    before: str = "(?<![a-z])",
    **options,
) -> SecretPattern:
    """Build a ``name = value`` pattern. Its prefilter tests names only at ``:`` and ``=``, not at every character."""
    prefilter_regex = rf"""(?i)[:=](?<=(?:{name_regex}|["'\x20]).)"""
    return SecretPattern(
        kind,
        role,
        f"(?i){before}(?:{name_regex}){_ASSIGNMENT}{value_regex}",
        _ASSIGNMENT_OPERATORS,
        prefilter_regex,
        **options,
    )


# Pattern order breaks ties between spans with the same start offset.
PATTERNS = (
    _assignment_pattern(
        "assign",
        "secret",
        "password|passwd|secret|token|api_?key",
        r"([\w+/.=-]+)",
        before="",
        weak=False,
        least_length=6,
    ),
    SecretPattern(
        "access", "identifier", r"(AKIA[A-Z0-9]{16,})", ("AKIA",), weak=False
    ),
    SecretPattern(
        "hex", "secret", r"([0-9a-f]{24,})", clue=_LONG_BASE64_RUN, weak=False
    ),
    _assignment_pattern(
        "phrase", "secret", "pass(?:wd|word|phrase)?|pwd|pin", r"""([^\s"',;]+)"""
    ),
    SecretPattern(
        "key",
        "secret",
        rf"(?:^|[^{_BASE64}])([{_BASE64}]{{40}})(?![{_BASE64}=])",
        clue=_LONG_BASE64_RUN,
    ),
    _assignment_pattern(
        "account", "identifier", "user(?:name)?|login|client_?id", r"([\w.@-]*\w)"
    ),
    _assignment_pattern(
        "host", "endpoint", "host(?:name)?|server|endpoint", r"(?!\w+://)([\w.:-]*\w)"
    ),
    SecretPattern("url_user", "identifier", r"://([^\s/:@]+)(?=:[^\s/@]+@)", ("://",)),
    SecretPattern("url_password", "secret", r"://[^\s/:@]*:([^\s/@]+)(?=@)", ("://",)),
    SecretPattern("url_host", "endpoint", r"://(?:[^\s/@]+@)?([\w.:-]*\w)", ("://",)),
)
# Every complementary pair includes a secret, so a text that matches none of these has no spans.
_PREFILTER_PATTERNS = tuple(
    pattern for pattern in PATTERNS if pattern.role == "secret" or not pattern.weak
)
_SCOPE_BREAK = SecretPattern(
    "break", "break", r"(\n)(?=[ \t\r]*(?:\n|\[[\w .-]+\][ \t\r]*\n))"
)


def with_secrets(docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Add a ``secrets`` column with the spans detected in ``text``, sorted by start offset.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``role``, ``scope`` and
    ``partners``: the start offsets of complementary components within ``max_distance`` characters.
    Matches of the same kind never overlap, and weak candidates contained in a strong one are dropped.
    ``start`` points to the value to redact; ``match_start`` points to the full match, including any ``name =``.

    Null or empty texts have no spans. All rows and columns are preserved, even with null or
    duplicate IDs, except that an existing ``secrets`` column is replaced.
    """
    span = F.struct(
        "start", "rank", "end", "kind", "role", "scope", "partners", "match_start"
    )
    sorted_spans = F.transform(
        F.sort_array(F.collect_list(span)), lambda x: x.dropFields("rank")
    )
    spans = (
        _filter_candidates(materialize(_find_candidates(docs)), max_distance)
        .groupBy("key")
        .agg(sorted_spans.alias("secrets"))
    )
    original_row = F.struct(*map(quoted, docs.drop("secrets").columns))
    keyed_docs = docs.select(document_key().alias("key"), original_row.alias("row"))
    return keyed_docs.join(spans, "key", "left").select(
        "row.*", F.coalesce("secrets", F.array()).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE, mask: str = MASK
) -> DataFrame:
    """Replace each span found by ``with_secrets`` with ``mask``, merging overlapping spans. No rows are dropped.

    If an ``n_chars`` column exists, it is updated for redacted texts. Texts with no candidates
    pass through without a shuffle.
    """
    has_candidates = F.coalesce(_matches_any(*_PREFILTER_PATTERNS), F.lit(False))
    candidate_docs = materialize(
        docs.filter(has_candidates).select(
            "doc_id", "text", F.struct("*").alias("original")
        )
    )
    masked_docs = with_secrets(candidate_docs, max_distance).withColumn(
        "text", _mask_spans(F.col("text"), F.col("secrets"), mask)
    )
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    redacted_docs = masked_docs.select(
        F.when(F.size("secrets") > 0, updated_row)
        .otherwise(F.col("original"))
        .alias("row")
    )
    return docs.filter(~has_candidates).union(redacted_docs.select("row.*"))


def _matches_any(*patterns: SecretPattern) -> Column:
    """Check whether any pattern matches. Patterns with the same ``hints`` and ``clue`` share one prefilter."""
    text = F.col("text")
    conditions_by_prefilter = defaultdict(list)
    for pattern in patterns:
        conditions_by_prefilter[pattern.hints, pattern.clue].append(
            text.rlike(pattern.regex)
        )

    def passes_prefilter(substrings: tuple[str, ...], regex: str | None) -> Column:
        has_substring = reduce(or_, map(text.contains, substrings))
        return has_substring & text.rlike(regex) if regex else has_substring

    return reduce(
        or_,
        [
            passes_prefilter(substrings, regex) & reduce(or_, conditions)
            for (substrings, regex), conditions in conditions_by_prefilter.items()
        ],
    )


def _extract_matches(pattern: SecretPattern, rank: int) -> Column:
    """Return each match's end offset relative to the previous match's end, its ``width`` and its candidate length."""
    text, regex = F.col("text"), F.lit(pattern.regex)
    segments = F.arrays_zip(
        F.split(text, pattern.regex).alias("gap"),
        F.regexp_extract_all(text, regex, 0).alias("match"),
        F.regexp_extract_all(text, regex, 1).alias("candidate"),
    )

    def measure_segment(segment: Column, index: Column) -> Column:
        width = F.length(segment["match"])
        end_delta = (F.length(segment["gap"]) + width).alias("advance")
        length = F.length(segment["candidate"]).alias("length")
        return F.struct(
            F.lit(rank).alias("rank"),
            index.alias("nth"),
            end_delta,
            width.alias("width"),
            length,
        )

    return F.when(
        _matches_any(pattern), F.transform(segments, measure_segment)
    ).otherwise(F.array())


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate, with its position and scope, for each distinct document passing the prefilter."""
    patterns = (*PATTERNS, _SCOPE_BREAK)
    *candidate_matches, break_matches = (
        _extract_matches(pattern, rank) for rank, pattern in enumerate(patterns)
    )

    def append_scope_breaks(candidates: Column) -> Column:
        return F.when(F.size(candidates) > 0, F.concat(candidates, break_matches))

    def get_pattern_field(field: str) -> Column:
        return F.lit([getattr(pattern, field) for pattern in patterns])[F.col("rank")]

    # Bind the candidates to a lambda variable so the regex searches are evaluated only once.
    matches = F.transform(F.array(F.concat(*candidate_matches)), append_scope_breaks)[0]
    end = F.sum("advance").over(Window.partitionBy("key", "rank").orderBy("nth"))
    is_break = F.col("kind") == _SCOPE_BREAK.kind
    return (
        docs.filter(_matches_any(*_PREFILTER_PATTERNS))
        .select(document_key().alias("key"), "text")
        .select("key", F.inline(matches))
        .dropna(subset="advance")
        .distinct()
        .repartition("key")
        .withColumns(
            {
                "end": end,
                **{
                    field: get_pattern_field(field)
                    for field in ("kind", "role", "weak")
                },
            }
        )
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "match_start": F.col("end") - F.col("width"),
            }
        )
        .withColumn(
            "scope",
            F.count_if(is_break).over(Window.partitionBy("key").orderBy("start")),
        )
        .filter(~is_break & (F.col("length") >= get_pattern_field("least_length")))
        .drop("nth", "advance", "width", "length")
    )


def _filter_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Keep strong candidates, plus weak ones that have a complementary match and are not inside a strong one.

    Each candidate is joined to all candidates within ``max_distance``, including itself. The range join
    uses bins of ``max_distance`` characters to limit fan-out in texts with many candidates.
    """

    def explode_bins(margin: int) -> Column:
        first_bin, last_bin = (
            F.floor(offset / max(max_distance, 1))
            for offset in (F.col("start") - margin, F.col("end") + margin)
        )
        return F.explode(F.sequence(first_bin, last_bin)).alias("cell")

    start = F.col("start")
    end = F.col("end")
    other = F.col("other")
    other_candidates = candidates.select(
        "key",
        "scope",
        explode_bins(0),
        F.struct("start", "end", "role", "weak").alias("other"),
    )
    is_disjoint = (other["start"] >= end) | (other["end"] <= start)
    is_complementary = is_disjoint & (
        (F.col("role") == "secret") != (other["role"] == "secret")
    )
    is_covered = ~other["weak"] & (other["start"] <= start) & (end <= other["end"])
    return (
        candidates.select("*", explode_bins(max_distance))
        .join(other_candidates, ["key", "scope", "cell"])
        .filter(
            (other["start"] <= end + max_distance)
            & (other["end"] >= start - max_distance)
        )
        .groupBy(*candidates.columns)
        .agg(
            F.sort_array(F.collect_set(F.when(is_complementary, other["start"]))).alias(
                "partners"
            ),
            F.bool_or(is_covered).alias("covered"),
        )
        .filter("NOT weak OR (size(partners) > 0 AND NOT covered)")
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Redact spans by concatenating the gaps between them with ``mask`` as the separator.

    Starts and ends are sorted independently. Each gap runs from the nth end to the next start, and is
    skipped if that start comes first (overlapping spans).
    """
    gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"])).alias("begin")
    gap_ends = F.concat(spans["start"], F.array(F.length(text))).alias("stop")
    gaps = F.filter(
        F.arrays_zip(gap_starts, gap_ends), lambda gap: gap["begin"] <= gap["stop"]
    )

    def extract_gaps(utf32_text: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_bytes = F.substring(
                utf32_text,
                (4 * gap["begin"] + 1).cast("int"),
                (4 * (gap["stop"] - gap["begin"])).cast("int"),
            )
            # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), gap_bytes), "UTF-32"
            )

        return F.transform(gaps, extract_gap)

    # Fixed-width UTF-32 allows slicing by offset; in UTF-8 each substring would scan from the start of the text.
    return F.array_join(
        F.transform(F.array(F.encode(text, "UTF-32")), extract_gaps)[0], mask
    )
