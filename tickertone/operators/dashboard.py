"""Build the live dashboard tables from a buffer of the latest signal messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numbers import format_two_decimals
from tickertone.functions.signal import color
from tickertone.operators.history import get_latest_per_ticker
from tickertone.operators.messages import decode_signals
from tickertone.operators.ordered import with_preceding_aggregate

# Number of recent messages to try decoding first, as a multiple of the buffer size.
_TAIL_FACTOR = 4

_POINT_COLUMNS = [
    "ticker",
    "point_no",
    "seq",
    "window_start",
    "avg_sentiment",
    "avg_momentum_pct",
]


def recent_signals(
    messages: DataFrame, size: int, arrival: Column | None = None
) -> DataFrame:
    """Return a buffer of the latest `size` parseable signals by `arrival`, with `appended_at`.

    `arrival` defaults to `seq`. Revisions and resent duplicates are included. Parsing is expensive,
    so the full input is decoded only if the most recent messages cannot fill the buffer.
    """
    arrival = F.col("seq") if arrival is None else arrival
    tail_size = size * _TAIL_FACTOR
    signals = decode_signals(messages, keep=["appended_at"])
    tail_keys = (
        messages.orderBy(arrival.desc())
        .select(arrival, "seq")
        .limit(tail_size)
        .collect()
    )
    if len(set(tail_keys)) == tail_size:
        tail = signals.filter(arrival >= tail_keys[-1][0] + 1)
        if tail.count() >= size:
            return tail.orderBy(arrival.desc(), F.desc("seq")).limit(size)
    return get_latest_signals(signals, size, arrival)


def get_latest_signals(signals: DataFrame, size: int, arrival: Column) -> DataFrame:
    """Return the latest `size` signals by `arrival`, deduplicated on `seq`."""
    return (
        signals.dropDuplicates(["seq"])
        .orderBy(arrival.desc(), F.desc("seq"))
        .limit(size)
    )


def cards(signals: DataFrame) -> DataFrame:
    """Build one card per ticker from its latest signal, with a color and formatted values."""
    return get_latest_per_ticker(signals).select(
        "ticker",
        "window_start",
        "signal",
        color(F.col("signal")).alias("color"),
        format_two_decimals("last_close", prefix="$").alias("price_text"),
        format_two_decimals("avg_momentum_pct", suffix="%", sign="+").alias(
            "momentum_text"
        ),
        format_two_decimals("avg_sentiment", sign="+").alias("sentiment_text"),
    )


def trends(buffer: DataFrame) -> DataFrame:
    """Return each ticker's sentiment and momentum chart points, numbered oldest first."""
    ticker_window = Window.partitionBy("ticker").orderBy("window_start", "seq")
    return buffer.withColumn("point_no", F.row_number().over(ticker_window)).select(
        _POINT_COLUMNS
    )


def distributed_trends(signals: DataFrame) -> DataFrame:
    """Compute the same result as `trends` when a ticker's series may be too large for one task."""
    points = signals.withColumn("one", F.lit(1))
    counted = with_preceding_aggregate(
        points, ["ticker"], ["window_start", "seq"], F.sum, "one", "before"
    )
    point_no = (F.coalesce("before", F.lit(0)) + 1).cast("int")
    return counted.withColumn("point_no", point_no).select(_POINT_COLUMNS)


def feed(buffer: DataFrame) -> DataFrame:
    """Number the buffered signals, latest window first. The fixed buffer size bounds the sort."""
    newest_first = Window.orderBy(F.desc("window_start"), "ticker", F.desc("seq"))
    return buffer.select(F.row_number().over(newest_first).alias("position"), "*")
