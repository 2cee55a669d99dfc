"""Serialization of flat JSON messages, with explicit nulls and UTC timestamps that have no time zone suffix."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Regexes for the common JSON representations of each column type. Control characters are listed
# individually, because Java then matches them with a table lookup, a third faster than with a range.
_UNESCAPED = r'[^"\\' + "".join(rf"\x{code:02x}" for code in range(32)) + "]*"
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_SHORT_INTEGER = r"-?(?:0|[1-9]\d{0,8})"
_FAST_PATH_PATTERNS = {
    "string": f'"{_UNESCAPED}(?:{_ESCAPE}{_UNESCAPED})*+"',
    "int": _SHORT_INTEGER,
    "bigint": _SHORT_INTEGER,
    "double": _SHORT_INTEGER + r"(?:\.\d{1,20})?",
}
# Spark's parser rejects numbers over 1,000 characters, so digits no double can use are truncated outside strings.
_EXCESS_DIGITS = r'(?s)("(?:[^"\\]++|\\.)*+"?)|(\d{320})\d+'


def serialize_json(fields: Sequence[str]) -> Column:
    """Serialize exactly the given columns, in order, as a JSON object."""
    return F.to_json(
        F.struct(*fields), {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS}
    )


def deserialize_json(text: Column, schema: str) -> Column:
    """Deserialize the output of ``serialize_json``. For external input, use ``parse_json_object``."""
    return F.from_json(text, schema, _TIMESTAMP_OPTIONS)


def parse_json_object(
    text: Column, types: Mapping[str, str], fields: Sequence[str] = ()
) -> Column:
    """Parse ``text`` into a struct of ``fields`` (default: all), or null if it is not one complete JSON object.

    ``types`` lists the producer's fields in their usual order. Missing fields and fields of the
    wrong JSON type are null. ``from_json`` alone would coerce the number 12 to the string ``12``,
    so it is used directly only when a regex confirms the field types. Nearly all objects take this
    fast path; the rest fall back to a parser that validates each value at three times the cost.
    """
    if unsupported := set(types.values()) - set(_FAST_PATH_PATTERNS):
        raise ValueError(
            f"JSON values cannot be read as {', '.join(sorted(unsupported))}"
        )
    selected = {name: types[name] for name in fields or types}
    regex = ", ?".join(
        f'"{re.escape(name)}": ?(?:{_FAST_PATH_PATTERNS[dtype]}|null)'
        for name, dtype in types.items()
    )
    fast_path = F.from_json(
        text, ", ".join(f"`{name}` {dtype}" for name, dtype in selected.items())
    )
    return F.when(text.rlike(rf"\A\{{{regex}\}}\z"), fast_path).otherwise(
        _parse_strict_object(text, selected)
    )


def _parse_strict_object(text: Column, types: Mapping[str, str]) -> Column:
    """Parse the fields as variants, which preserve their JSON type for validation.

    Spark stops parsing after the first value, so it would accept an object with trailing garbage.
    The text is therefore wrapped in an array and followed by a sentinel element. The sentinel holds
    the text's hash, which trailing data cannot imitate, and is reached only if the text is a single value.
    """
    fields_ddl = ", ".join(f"`{name}`: variant" for name in [*types, "_seal"])
    checksum = F.xxhash64(text)
    truncated = F.when(
        F.octet_length(text) > 1000, F.regexp_replace(text, _EXCESS_DIGITS, "$1$2")
    ).otherwise(text)
    wrapped = F.concat(
        F.lit("["), truncated, F.lit(',{"_seal":'), checksum.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)

    def to_typed_struct(elements: Column) -> Column:
        payload = F.get(elements, 0)
        is_single_object = payload.isNotNull() & (
            F.get(elements, 1)["_seal"].try_cast("bigint") == checksum
        )
        values = [
            _cast_variant(payload[name], dtype).alias(name)
            for name, dtype in types.items()
        ]
        return F.when(is_single_object, F.struct(*values))

    return _evaluate_once(parsed, to_typed_struct)


def _cast_variant(variant: Column, data_type: str) -> Column:
    if data_type == "string":
        # Any variant casts to string, but only a string variant casts to binary.
        return variant.try_cast("binary").cast("string")
    json_type = F.schema_of_variant(variant)
    is_compatible = (
        ~json_type.isin("STRING", "BOOLEAN")
        if data_type == "double"
        else json_type == "BIGINT"
    )
    return F.when(is_compatible, variant.try_cast(data_type))


def _evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, preventing Spark from re-evaluating ``value`` at every reference to it."""
    return F.transform(F.array(value), function)[0]
