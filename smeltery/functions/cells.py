"""Strict type parsing for text cells. Malformed values become null instead of raising an error.

Spark's casts alone are too permissive for raw input: they accept ``2026`` as a timestamp and ``1d``
or ``NaN`` as a price. Each cast is therefore guarded by a regex for the expected format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\d+"
_DECIMAL = r"(?:\d+(?:\.\d*)?|\.\d+)"
_DATE = r"\d{4}-\d{2}-\d{2}"
_CLOCK = r"\d{2}:\d{2}:\d{2}"

INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp")


def parse_cell(cell: Column, data_type: str) -> Column:
    """Parse a CSV cell as ``data_type``. Strings are returned unchanged; other values are trimmed first."""
    if data_type == "string":
        return cell
    value = F.trim(cell)
    if data_type in ("int", "bigint"):
        return F.when(
            _matches_pattern(value, f"[+-]?{_DIGITS}"), value.try_cast(data_type)
        )
    if data_type == "double":
        return F.when(
            _matches_pattern(value, f"[+-]?{_DECIMAL}"), value.try_cast("double")
        )
    if data_type == "date":
        return _parse_date(value)
    if data_type == "timestamp":
        return _parse_timestamp(value)
    raise ValueError(f"CSV cells cannot be read as {data_type}")


def parse_iso_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss``, with optional fractional seconds and no time zone, as a UTC timestamp."""
    return F.when(
        _matches_pattern(text, rf"{_DATE}T{_CLOCK}(?:\.\d+)?"), _parse_as_utc(text)
    )


def compatible_types(cell: Column) -> Column:
    """Return a bitmask of the ``INFERRED_TYPES`` that can hold the untrimmed cell, to aggregate with ``bit_and``."""
    number = cell.try_cast("bigint")
    numeric_mask = (
        F.when(number.between(-(2**31), 2**31 - 1), _bits("int", "bigint", "double"))
        .when(number.isNotNull(), _bits("bigint", "double"))
        .otherwise(_bits("double"))
    )
    temporal_mask = F.when(cell.contains(":"), _bits("timestamp")).otherwise(
        _bits("date", "timestamp")
    )
    return (
        F.when(_matches_pattern(cell, f"-?{_DIGITS}"), numeric_mask)
        .when(_parse_timestamp(cell).isNotNull(), temporal_mask)
        .when(_matches_pattern(cell, f"-?{_DECIMAL}"), _bits("double"))
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the first type in a ``compatible_types`` bitmask, or ``string`` if it is zero or null."""
    candidates = [
        F.when(type_mask.bitwiseAND(_bits(name)) != 0, name) for name in INFERRED_TYPES
    ]
    return F.coalesce(*candidates, F.lit("string"))


def _bits(*type_names: str) -> int:
    return sum(1 << INFERRED_TYPES.index(name) for name in type_names)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_date(text: Column) -> Column:
    return F.when(_matches_pattern(text, _DATE), text.try_cast("date"))


def _parse_timestamp(text: Column) -> Column:
    padded_text = F.rpad(text, len("yyyy-MM-dd HH:mm:ss"), " 00:00:00")
    return F.when(
        _matches_pattern(text, f"{_DATE}(?: {_CLOCK})?"), _parse_as_utc(padded_text)
    )


def _parse_as_utc(text: Column) -> Column:
    return F.concat(text, F.lit("Z")).try_cast("timestamp")
