"""Range boundaries: a short sorted list of values, embedded in the query plan, used to assign rows to buckets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Cuts:
    """Boundary structs of type ``point_type``, sorted ascending with nulls first.

    They are stored as JSON so that they enter the plan as a single literal, regardless of count or type.
    """

    points: Sequence[str]
    point_type: str

    @classmethod
    def at(cls, df: DataFrame) -> Cuts:
        """Create a boundary from each row of ``df``. The caller must limit its size, for example by sampling.

        Boundaries are collected once, so ranks are consistent across later stages and task retries.
        """
        point_type = (
            "struct<"
            + ", ".join(f"`{name}`: {data_type}" for name, data_type in df.dtypes)
            + ">"
        )
        json_df = df.select(
            F.to_json(F.struct(*df.columns), _TIMESTAMP_OPTIONS).alias("text")
        )
        points = F.sort_array(
            F.collect_list(
                F.struct(F.from_json("text", point_type, _TIMESTAMP_OPTIONS), "text")
            )
        )
        return cls(json_df.agg(points["text"]).first()[0], point_type)

    def __len__(self) -> int:
        return len(self.points)

    def quantiles(self, num_buckets: int) -> Cuts:
        """Return the boundaries that split these points into ``num_buckets`` equal-sized buckets."""
        indices = (
            [len(self) * bucket // num_buckets for bucket in range(1, num_buckets)]
            if self.points
            else []
        )
        return Cuts([self.points[i] for i in indices], self.point_type)

    def has_repeats(self) -> bool:
        return len(set(self.points)) < len(self.points)

    def as_array(self) -> Column:
        """Return the boundaries as a constant array, which the optimizer parses once."""
        return F.from_json(
            F.lit(f"[{','.join(self.points)}]"),
            f"array<{self.point_type}>",
            _TIMESTAMP_OPTIONS,
        )

    def with_rank(self, df: DataFrame, rank_col: str, point: Column) -> DataFrame:
        """Add ``rank_col`` with the number of boundaries at or below the struct ``point``, or 0 if it is null.

        Uses a binary search in which each step is a projection that computes one bit of the rank.
        Unlike a loop in a higher-order function, this stays within whole-stage code generation.
        """
        # Cast once up front. Otherwise, a point with non-nullable fields would be recast at every step.
        ranked_df = df.withColumns(
            {"_point": point.cast(self.point_type), rank_col: F.lit(0)}
        )
        for bit in reversed(range(len(self).bit_length())):
            pivots = Cuts(
                self.points[2**bit - 1 :: 2 ** (bit + 1)], self.point_type
            ).as_array()
            rank_bit = F.when(F.get(pivots, rank_col) <= F.col("_point"), 1).otherwise(
                0
            )
            ranked_df = ranked_df.withColumn(rank_col, F.col(rank_col) * 2 + rank_bit)
        return ranked_df.drop("_point")
