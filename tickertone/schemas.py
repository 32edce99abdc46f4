"""Schemas for records, messages and input tables. Timestamps are UTC instants."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BYTES = BinaryType()


def record(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `fields` as nullable columns."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Arrival order within a table or topic. Not contiguous; used as a tiebreaker for equal timestamps.
SEQUENCE_SCHEMA = record(seq=LONG)

OHLC_SCHEMA = record(open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE)

EVENT_SCHEMA = record(ticker=TEXT, timestamp=TIME)

QUOTE_SCHEMA = record(EVENT_SCHEMA, OHLC_SCHEMA, volume=LONG, momentum_pct=DOUBLE)

NEWS_SCHEMA = record(
    EVENT_SCHEMA, headline=TEXT, summary=TEXT, publisher=TEXT, link=TEXT
)

SIGNAL_SCHEMA = record(
    ticker=TEXT,
    window_start=TIME,
    window_end=TIME,
    avg_sentiment=DOUBLE,
    last_close=DOUBLE,
    avg_momentum_pct=DOUBLE,
    signal=TEXT,
)

ARTICLE_SCHEMA = record(
    id=TEXT,
    title=TEXT,
    summary=TEXT,
    provider=record(displayName=TEXT),
    canonicalUrl=record(url=TEXT),
)

MESSAGE_SCHEMA = record(
    SEQUENCE_SCHEMA,
    partition_no=LONG,
    record_offset=LONG,
    appended_at=TIME,
    key=BYTES,
    value=BYTES,
)

LEXICON_SCHEMA = record(term=TEXT, valence=DOUBLE)

TABLE_SCHEMAS = {
    "watchlist": record(ticker=TEXT),
    "price_bars": record(
        record(
            SEQUENCE_SCHEMA, ticker=TEXT, polled_at=TIME, bar_ts=TIME, session_date=DATE
        ),
        OHLC_SCHEMA,
        volume=DOUBLE,
    ),
    "previous_closes": record(
        SEQUENCE_SCHEMA,
        ticker=TEXT,
        session_date=DATE,
        fetched_at=TIME,
        prev_close=DOUBLE,
    ),
    "news_polls": record(SEQUENCE_SCHEMA, ticker=TEXT, polled_at=TIME, articles=TEXT),
    "quote_messages": MESSAGE_SCHEMA,
    "news_messages": MESSAGE_SCHEMA,
    "signal_messages": MESSAGE_SCHEMA,
    "market_quotes": record(SEQUENCE_SCHEMA, QUOTE_SCHEMA),
    "market_news": record(SEQUENCE_SCHEMA, NEWS_SCHEMA),
    "signal_history": record(SEQUENCE_SCHEMA, SIGNAL_SCHEMA),
    "headline_labels": record(label_id=LONG, headline=TEXT, label=TEXT),
    "base_lexicon": record(record(line_no=LONG), LEXICON_SCHEMA),
    "documents": record(doc_id=LONG, text=TEXT),
}
