"""Transform polled one-minute price bars into quotes and settled bars.

Each poll returns all of a ticker's bars for the session so far. The last bar is still in progress.
"""

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numbers import is_finite, is_number
from tickertone.functions.signal import momentum
from tickertone.functions.times import period_start
from tickertone.operators.keyed import last_per_key, lookup_join
from tickertone.operators.records import filter_valid_events
from tickertone.schemas import OHLC_SCHEMA

BAR_VALUE_COLUMNS = (*OHLC_SCHEMA.names, "volume")
POLL_KEY = ("ticker", "polled_at")


def is_complete() -> Column:
    """Return a predicate that is true when none of a bar's OHLCV values is null or NaN."""
    return reduce(and_, map(is_number, BAR_VALUE_COLUMNS))


def filter_complete_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a null or NaN OHLCV value."""
    return bars.filter(is_complete())


def select_best_bar_per_poll(bars: DataFrame) -> DataFrame:
    """Select each poll's latest complete bar, falling back to a bar with `complete` set to false."""
    flagged = bars.withColumn("complete", is_complete())
    return last_per_key(flagged, POLL_KEY, ["complete", "bar_ts", "seq"])


def with_momentum(bars: DataFrame, previous_closes: DataFrame) -> DataFrame:
    """Add the latest `prev_close` fetched for each bar's session and the derived `momentum_pct`."""
    join_keys = ["ticker", "session_date"]
    latest_closes = previous_closes.groupBy(join_keys).agg(
        F.max_by("prev_close", "seq").alias("prev_close")
    )
    return lookup_join(bars, latest_closes, join_keys).withColumn(
        "momentum_pct", momentum(F.col("close"), F.col("prev_close"))
    )


def bars_to_quotes(poll_bars: DataFrame, previous_closes: DataFrame) -> DataFrame:
    """Convert one complete bar per poll to a quote record, using the poll time as its timestamp."""
    in_long_range = (F.col("volume") >= -(2.0**63)) & (F.col("volume") < 2.0**63)
    return with_momentum(poll_bars, previous_closes).select(
        "ticker",
        F.col("polled_at").alias("timestamp"),
        *OHLC_SCHEMA.names,
        F.when(in_long_range, F.col("volume")).cast("long").alias("volume"),
        "momentum_pct",
    )


def filter_valid_prices(quotes: DataFrame) -> DataFrame:
    """Keep quotes that have a ticker, a timestamp and a finite, positive close."""
    return filter_valid_events(quotes).filter(is_finite("close") & (F.col("close") > 0))


def settled_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars, keeping the last polled complete version regardless of arrival order."""
    return last_per_key(
        filter_complete_bars(bars), ["ticker", "bar_ts"], ["polled_at", "seq"]
    )


def resample(
    bars: DataFrame, previous_closes: DataFrame, period: timedelta
) -> DataFrame:
    """Resample settled bars to `period` and add momentum. Empty periods are not filled."""
    resampled = bars.groupBy(
        "ticker", period_start("bar_ts", period).alias("period_start")
    ).agg(
        F.count("*").alias("bars"),
        F.min_by("open", "bar_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.max_by("session_date", "bar_ts").alias("session_date"),
    )
    return with_momentum(resampled, previous_closes).drop("session_date", "prev_close")
