"""SHA-256 row hashes for detecting changes in tracked columns.

Dimensions persist these hashes, so a hash function must never change once a table uses it. The
first three functions join values with a separator, so different rows can collide; they exist for
compatibility with existing tables. New tables should use ``unambiguous_hash``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator and null placeholder that the hashes in existing dimensions depend on.
SEPARATOR = "||"
NULL_TEXT = "NA"


def null_skipping_hash(*values: Column | str) -> Column:
    """Hash the non-null values. Moving a value into an adjacent null column does not change the hash."""
    return F.sha2(F.concat_ws(SEPARATOR, *map(_cast_to_string, values)), 256)


def null_marking_hash(*values: Column | str) -> Column:
    """Hash all values, replacing nulls with a placeholder. Null therefore collides with the string ``NA``."""
    return null_skipping_hash(
        *[F.coalesce(_cast_to_string(value), F.lit(NULL_TEXT)) for value in values]
    )


def caseless_hash(*values: Column | str) -> Column:
    """Apply ``null_marking_hash`` to the lowercased values for case-insensitive change detection."""
    return null_marking_hash(*[F.lower(_cast_to_string(value)) for value in values])


def unambiguous_hash(*values: Column | str) -> Column:
    """Hash the values, prefixing each with its byte length so that different rows never share an encoding."""
    encoded = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in map(_cast_to_string, values)
    ]
    return F.sha2(F.concat(*[F.coalesce(value, F.lit("-")) for value in encoded]), 256)


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces. Tabs and other whitespace are preserved."""
    return F.lower(F.trim(text))


def _cast_to_string(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("string")
