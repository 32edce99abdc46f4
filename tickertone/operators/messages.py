"""Message serialization: the key is the ticker and the value is a UTF-8 JSON object."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.functions.columns import with_pushdown_barrier
from tickertone.functions.json_text import (
    parse_json,
    parse_timestamp,
    reject_quoted_infinity,
    unquote_infinity,
)
from tickertone.schemas import (
    DOUBLE,
    EVENT_SCHEMA,
    NEWS_SCHEMA,
    QUOTE_SCHEMA,
    SIGNAL_SCHEMA,
    TEXT,
    TIME,
    record,
)

_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

# Only signals accept quoted infinities. In other messages, "NaN" is the only valid quoted number.
_SIGNAL_INFINITIES = ("Infinity", "-Infinity")


def encode(records: DataFrame, schema: StructType) -> DataFrame:
    """Add binary `key` and `value` columns, serializing the non-null fields of `schema` as JSON."""
    json_text = F.to_json(F.struct(*schema.names), _WRITE_OPTIONS)
    if unquoted_fields := [
        name
        for name in _get_double_field_names(schema)
        if name not in SIGNAL_SCHEMA.names
    ]:
        json_text = unquote_infinity(json_text, unquoted_fields)
    message_cols = {"key": F.col("ticker"), "value": json_text}
    return records.withColumns(
        {name: col.cast("binary") for name, col in message_cols.items()}
    )


def parse_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed fields of `schema` and a `readable` flag, true if the value is a JSON object.

    Fields that are missing or do not match their type are null.
    """
    wire_schema = record(
        **{f.name: TEXT if f.dataType == TIME else f.dataType for f in schema}
    )
    json_text = raw_text = F.col("value").cast("string")
    if double_fields := _get_double_field_names(schema):
        is_signal = set(double_fields) <= set(SIGNAL_SCHEMA.names)
        json_text = reject_quoted_infinity(
            raw_text, double_fields, _SIGNAL_INFINITIES if is_signal else ()
        )
    json_text = F.when(F.is_valid_utf8(raw_text), json_text)
    body = F.col("_body")
    fields = {
        f.name: parse_timestamp(body[f.name]) if f.dataType == TIME else body[f.name]
        for f in schema
    }
    parsed = messages.select(
        "*", with_pushdown_barrier(_body=parse_json(json_text, wire_schema))
    )
    return parsed.select(
        *messages.columns, with_pushdown_barrier(readable=body.isNotNull(), **fields)
    )


def decode(
    messages: DataFrame,
    schema: StructType,
    fields: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return `seq`, the `schema` fields and the `keep` columns for all messages, even invalid ones.

    Pass `fields` to parse only a subset of the schema.
    """
    pruned_schema = StructType([schema[name] for name in fields or schema.names])
    return parse_messages(messages, pruned_schema).select(
        "seq", *pruned_schema.names, *keep
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode only the ticker and timestamp of quotes or news, dropping rows missing either."""
    return _decode_valid_records(messages, EVENT_SCHEMA, "timestamp", (), ())


def decode_quotes(
    messages: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode quotes that have a ticker and a timestamp, parsing `fields` (default: all)."""
    return _decode_valid_records(messages, QUOTE_SCHEMA, "timestamp", fields, keep)


def decode_news(
    messages: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode news records that have a ticker and a timestamp, parsing `fields` (default: all)."""
    return _decode_valid_records(messages, NEWS_SCHEMA, "timestamp", fields, keep)


def decode_signals(
    messages: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode signals that have a ticker and a window start, parsing `fields` (default: all)."""
    return _decode_valid_records(messages, SIGNAL_SCHEMA, "window_start", fields, keep)


def _get_double_field_names(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == DOUBLE]


def _decode_valid_records(
    messages: DataFrame,
    schema: StructType,
    time_col: str,
    fields: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    selected_fields = [
        name
        for name in schema.names
        if not fields or name in ("ticker", time_col, *fields)
    ]
    return decode(messages, schema, selected_fields, keep).dropna(
        subset=["ticker", time_col]
    )
