"""Strict JSON and ISO-8601 timestamp parsers. Malformed input returns null instead of raising."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType

# Last key of the JSON envelope. It is random so that input cannot spoof it.
_SENTINEL = secrets.token_hex(8)

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)

# Regex replacements, applied in order, that normalize ISO-8601 variants to the full format.
_TIMESTAMP_REWRITES = (
    (r"\A(\d{4})(\d\d)(\d\d)(?=T)", "$1-$2-$3"),
    (r"\A([\d-]{10}) ", "$1T"),
    (r"\A[\d-]{10}\z", "$0T00"),
    (r"T\d\d(?![:\d])", "$0:00"),
    (r"T\d\d:?\d\d(?![:\d])", "$0:00"),
    (r"T(\d\d):?(\d\d):?(\d\d)", "T$1:$2:$3"),
    (r",", "."),
    (r"T[\d:.]+\z", "$0Z"),
)


def parse_json(text: Column | str, schema: DataType) -> Column:
    """Parse `text`, returning null unless it is exactly one JSON value matching `schema`.

    Fields with mismatched types become null. Plain `from_json` ignores trailing content and accepts
    an object as a single-element array. To reject both, the text is wrapped in an envelope that
    must parse to exactly its two keys, proving the input neither added keys nor closed it early.
    """
    wrapped = F.concat(F.lit('{"body":'), text, F.lit(f',"{_SENTINEL}":null}}'))
    parsed = F.from_json(
        wrapped, MapType(StringType(), schema), {"allowSingleQuotes": "false"}
    )

    def extract_body(envelope: Column) -> Column:
        return F.when(
            F.map_keys(envelope) == F.lit(["body", _SENTINEL]), envelope["body"]
        )

    return F.transform(F.array(parsed), extract_body)[0]


def reject_quoted_infinity(
    text: Column, fields: Sequence[str], allowed: Sequence[str] = ()
) -> Column:
    """Invalidate quoted infinity literals in the given JSON `fields`, except those in `allowed`.

    Spark parses several strings, such as "+INF", as numbers. An underscore prefix prevents that.
    """
    allowed_pattern = "|".join(["NaN", *allowed])
    prefix_pattern = (
        rf'"(?:{"|".join(fields)})"\s*:\s*"(?=[-+I\\])(?!(?:{allowed_pattern})")'
    )
    may_have_infinity = (
        text.contains("INF") | text.contains("Infinity") | text.contains("\\u00")
    )
    return F.when(
        may_have_infinity, F.regexp_replace(text, prefix_pattern, "$0_")
    ).otherwise(text)


def unquote_infinity(text: Column, fields: Sequence[str]) -> Column:
    """Replace Spark's quoted infinities in JSON `fields` with numbers that overflow to infinity."""
    pattern = rf':"(?<="(?:{"|".join(fields)})":")(?<sign>-?)Infinity"'
    return F.regexp_replace(text, pattern, ":${sign}1e999")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with microsecond precision, assuming UTC if it has no offset."""
    normalized = text
    for pattern, replacement in _TIMESTAMP_REWRITES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    fallback = F.regexp_extract(normalized, _ISO_TIMESTAMP_PATTERN, 0)
    return (
        F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text)
        .otherwise(fallback)
        .try_cast("timestamp")
    )
