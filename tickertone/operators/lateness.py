"""Use stored messages to measure how much late data the streaming signal job drops.

A micro-batch contains the messages appended during one trigger interval. Its records are dropped
from windows closed by earlier micro-batches, as determined by each feed's max event time so far.
Months of messages can therefore be analyzed in one pass instead of one micro-batch per minute.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.signal import SignalFormula
from tickertone.functions.times import time_bucket_index, shift
from tickertone.operators.keyed import lookup_join
from tickertone.operators.signals import with_signal
from tickertone.operators.windows import (
    SlidingWindows,
    union_feed_measures,
    build_news_measures,
    build_quote_measures,
    aggregate_by_window,
    with_window,
)
from tickertone.schemas import SIGNAL_SCHEMA
from tickertone.session import materialize

_DROPPED_COUNT_COLUMNS = {"news_count": "dropped_news", "quote_count": "dropped_quotes"}


def build_late_data_report(
    quotes: DataFrame,
    scored_news: DataFrame,
    trigger_interval: timedelta,
    windows: SlidingWindows,
    allowed_lateness: timedelta,
    formula: SignalFormula,
) -> DataFrame:
    """Report on-time and dropped record counts for closed windows with a signal or dropped records.

    Both feeds must include `appended_at`. `signal` is null for windows in which either feed had no
    on-time records.
    """
    batch_id = time_bucket_index("appended_at", trigger_interval).alias("delivery")
    news = build_news_measures(scored_news, "compound", more=[batch_id])
    records = materialize(
        union_feed_measures(build_quote_measures(quotes, batch_id), news)
    )
    watermarks = materialize(_compute_watermarks(records, allowed_lateness))
    windowed = with_window(lookup_join(records, watermarks, ["delivery"]), windows)
    is_late = F.coalesce(F.col("window.end") <= F.col("closed_before"), F.lit(False))
    measure_cols = records.drop("ticker", "timestamp", "delivery").columns
    classified = windowed.select(
        "ticker",
        "window",
        *[F.when(~is_late, F.col(name)).alias(name) for name in measure_cols],
        *[
            F.when(is_late, F.col(count_col)).alias(dropped_col)
            for count_col, dropped_col in _DROPPED_COUNT_COLUMNS.items()
        ],
    )
    return (
        with_signal(aggregate_by_window(classified), formula)
        .filter(F.col("window_end") <= watermarks.agg(F.max("closed_after")).scalar())
        .fillna(0, [*_DROPPED_COUNT_COLUMNS, *_DROPPED_COUNT_COLUMNS.values()])
        .filter(
            F.col("signal").isNotNull()
            | (F.greatest(*_DROPPED_COUNT_COLUMNS.values()) > 0)
        )
        .select(
            *SIGNAL_SCHEMA.names,
            *_DROPPED_COUNT_COLUMNS,
            *_DROPPED_COUNT_COLUMNS.values(),
        )
    )


def _compute_watermarks(records: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    """Compute the watermark before and after each micro-batch. The time span bounds the row count."""
    max_event_times = [
        F.max(F.when(F.col(n) > 0, F.col("timestamp"))).alias(n)
        for n in _DROPPED_COUNT_COLUMNS
    ]
    watermarks = records.groupBy("delivery").agg(*max_event_times)
    for name, frame_end in (("closed_before", -1), ("closed_after", 0)):
        running_window = Window.orderBy("delivery").rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        max_news_time, max_quote_time = (
            F.max(feed_col).over(running_window) for feed_col in _DROPPED_COUNT_COLUMNS
        )
        slowest_feed_time = F.when(
            max_news_time.isNotNull() & max_quote_time.isNotNull(),
            F.least(max_news_time, max_quote_time),
        )
        watermarks = watermarks.withColumn(
            name, shift(slowest_feed_time, -allowed_lateness)
        )
    return watermarks.drop(*_DROPPED_COUNT_COLUMNS)
