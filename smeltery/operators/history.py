"""Build SCD Type 2 history from timestamped records, and audit or repair existing history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.dedup import greatest_per_key
from smeltery.operators.scd import Scd2Spec
from smeltery.operators.sizing import materialize_if_needed
from smeltery.operators.windows import SplitWindow, first_after, last_before, sum_before


def build_history(
    records_df: DataFrame, spec: Scd2Spec, version_col: str | None = None
) -> DataFrame:
    """Build contiguous versions from records that have a ``row_hash`` and are unique by key and ``valid_from``.

    A record starts a new version if its hash differs from the previous record's, so reverting to earlier
    values also creates a version. ``version_col`` names an optional column with the per-key version number.
    """
    records_df = materialize_if_needed(records_df)
    window = SplitWindow.fit(records_df, [spec.key], [spec.valid_from])
    with_prev_hash_df = window.scan(
        window.sliced(records_df), _earlier_hash=last_before(F.col("row_hash"))
    )
    versions_df = with_prev_hash_df.filter(
        ~F.col("row_hash").eqNullSafe(F.col("_earlier_hash"))
    )
    intervals_df = window.scan(
        versions_df,
        _end=first_after(F.col(spec.valid_from)),
        _earlier_versions=sum_before(F.lit(1)),
    )
    columns = [
        *records_df.columns,
        F.col("_end").alias(spec.valid_to),
        F.col("_end").isNull().alias("is_current"),
    ]
    if version_col:
        columns.append((F.col("_earlier_versions") + 1).cast("int").alias(version_col))
    return intervals_df.select(*columns)


def repair_history(dimension_df: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Rebuild validity intervals and current flags from ``valid_from``, dropping null keys and redundant versions."""
    deduplicated_df = greatest_per_key(
        dimension_df.dropna(subset=[spec.key]), [spec.key, spec.valid_from]
    )
    return build_history(
        deduplicated_df.drop("is_current", spec.valid_to), spec
    ).select(*dimension_df.columns)


def audit_history(dimension_df: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Return one row per key and ``problem`` found in its history, with the number of ``occurrences``.

    ``no_current``, ``many_current``  the key does not have exactly one current row
    ``flag_mismatch``                 current rows with an end time, or closed rows without one
    ``empty_interval``                rows that end at or before their start
    ``gap``, ``overlap``              consecutive rows whose intervals are not contiguous
    ``same_hash``                     consecutive rows with the same ``row_hash``
    ``null_key``                      rows with a null key, which are excluded from the other checks
    """
    start = F.col(spec.valid_from)
    end = F.col(spec.valid_to)
    is_open = F.col("_open")
    row_count = F.col("_copies")
    order_cols = [spec.valid_from, "_open", spec.valid_to, "row_hash"]
    flagged_df = dimension_df.withColumn("_open", end.isNull())
    intervals_df = flagged_df.groupBy(spec.key, *order_cols).agg(
        F.count("*").alias("_copies"), F.count_if("is_current").alias("_current")
    )
    with_next_df = SplitWindow.fit(flagged_df, [spec.key], order_cols).scan(
        intervals_df, _next=first_after(F.struct(start, "row_hash"))
    )

    def count_adjacent_pairs(
        duplicate_condition: Column, next_condition: Column
    ) -> Column:
        """Count matching pairs of consecutive rows, both among an interval's duplicates and with the next interval."""
        matches_next = F.col("_next").isNotNull() & next_condition
        return F.sum(
            F.when(duplicate_condition, row_count - 1).otherwise(0)
        ) + F.count_if(matches_next)

    next_start = F.col("_next")[spec.valid_from]
    current_count = F.sum("_current")
    problem_counts = {
        "no_current": (current_count == 0).cast("bigint"),
        "many_current": F.when(current_count > 1, current_count),
        "flag_mismatch": F.sum(
            F.when(is_open, row_count - F.col("_current")).otherwise(F.col("_current"))
        ),
        "empty_interval": F.sum(F.when(end <= start, row_count)),
        "gap": count_adjacent_pairs(end < start, end < next_start),
        "overlap": count_adjacent_pairs(
            is_open | (end > start), is_open | (end > next_start)
        ),
        "same_hash": count_adjacent_pairs(
            F.lit(True), F.col("row_hash") == F.col("_next.row_hash")
        ),
        "null_key": F.sum(row_count),
    }
    return (
        with_next_df.groupBy(spec.key)
        .agg(*[count.alias(name) for name, count in problem_counts.items()])
        .unpivot(spec.key, list(problem_counts), "problem", "occurrences")
        .filter(
            (F.col("occurrences") > 0)
            & (F.col(spec.key).isNull() == (F.col("problem") == "null_key"))
        )
    )
