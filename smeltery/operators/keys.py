"""Surrogate keys that are consecutive, deterministic and never reused."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.sizing import materialize_if_needed
from smeltery.operators.windows import SplitWindow, sum_before


def assign_surrogate_keys(
    df: DataFrame,
    order_cols: Sequence[str],
    surrogate_key: str,
    existing_df: DataFrame | None = None,
    *,
    among: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive keys after the maximum in ``existing_df``, sorting by ``order_cols``, which must be unique.

    Ranges of the sort order are numbered in parallel. Unlike ``monotonically_increasing_id``, the keys
    depend only on the data, so a retried task or restarted job assigns the same ones.
    ``among`` is a cheaper superset of ``df``, sampled to choose the range boundaries.
    """
    max_key = (
        0
        if existing_df is None
        else existing_df.agg(F.coalesce(F.max(surrogate_key), F.lit(0))).scalar()
    )
    if among is None:
        among = df = materialize_if_needed(df)
    window = SplitWindow.fit(among, [], order_cols)
    numbered_df = window.scan(
        materialize_if_needed(df) if window.cuts else df,
        _earlier_rows=sum_before(F.lit(1)),
    )
    return numbered_df.select(
        *df.columns, (max_key + F.col("_earlier_rows") + 1).alias(surrogate_key)
    )


def new_dimension_members(
    candidates_df: DataFrame,
    existing_df: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Return the candidates missing from ``existing_df``, with new surrogate keys.

    ``candidates_df`` must have one row per natural key. Keys are compared with null-safe equality.
    """
    existing_keys_df = existing_df.select(F.struct(*natural_key).alias("_known"))
    new_members_df = candidates_df.join(
        existing_keys_df, F.struct(*natural_key) == F.col("_known"), "left_anti"
    )
    return assign_surrogate_keys(
        new_members_df, natural_key, surrogate_key, existing_df
    )
