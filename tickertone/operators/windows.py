"""Per-ticker aggregation over event-time windows, for batch and streaming DataFrames.

Quotes and news are first converted to additive measures. Both feeds then share one aggregation,
which avoids a join between them and allows partial aggregation before the shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.times import (
    MICROSECOND,
    MINUTE,
    event_sort_key,
    to_interval_string,
    to_micros,
    time_bucket_index,
    period_start,
    shift,
)
from tickertone.operators.records import filter_valid_events

# Allowed lateness: how long after its end a streaming window still accepts records.
DEFAULT_LATENESS = 2 * MINUTE

# Scores are summed in fixed point at this scale, so floating-point summation order cannot move a
# mean across a signal threshold.
_SCORE_SCALE = 1e12

# Each ticker's windows are aggregated in blocks that span this many window lengths.
_WINDOW_LENGTHS_PER_BLOCK = 12

# Measures that hold each feed's maximum event time, used to track its progress.
FEED_MAX_TIME_COLUMNS = ("newest_quote", "newest_news")

_NON_ADDITIVE_COLUMNS = (
    "ticker",
    "timestamp",
    "window",
    "last_close",
    "close_order",
    *FEED_MAX_TIME_COLUMNS,
)


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned, end-exclusive windows of `length` that start every `slide`."""

    length: timedelta = 5 * MINUTE
    slide: timedelta = MINUTE

    def __post_init__(self):
        if not timedelta(0) < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def pane(self) -> timedelta:
        """The longest interval that never crosses a window boundary: the GCD of length and slide."""
        return math.gcd(to_micros(self.length), to_micros(self.slide)) * MICROSECOND


def to_fixed_point(score_col: str) -> Column:
    """Convert a sentiment score column to fixed point for summation."""
    return F.rint(F.col(score_col) * _SCORE_SCALE)


def mean_from_fixed_point(scaled_sum: Column, count: Column) -> Column:
    """Return the mean of `count` scores from their fixed-point sum, or null if there are none."""
    return F.try_divide(scaled_sum, count * _SCORE_SCALE)


def mean_score_agg(score_col: str) -> Column:
    """Return an aggregate expression for the mean score that is independent of row order."""
    return mean_from_fixed_point(F.sum(to_fixed_point(score_col)), F.count(score_col))


def build_news_measures(
    scored_news: DataFrame, *score_cols: str, more: Sequence[Column] = ()
) -> DataFrame:
    """Build per-record news measures: `news_count`, fixed-point `score_cols` and any in `more`."""
    count = F.lit(1).alias("news_count")
    scores = [to_fixed_point(c).alias(c) for c in score_cols]
    return filter_valid_events(scored_news).select(
        "ticker", "timestamp", count, *scores, *more
    )


def build_close_measures(quotes: DataFrame, *more: Column) -> DataFrame:
    """Build per-quote count and last-close measures, plus the additive measures in `more`."""
    return filter_valid_events(quotes).select(
        "ticker",
        "timestamp",
        F.lit(1).alias("quote_count"),
        *more,
        F.col("close").alias("last_close"),
        event_sort_key().alias("close_order"),
    )


def build_quote_measures(quotes: DataFrame, *more: Column) -> DataFrame:
    """Extend `build_close_measures` with the sum and count measures for mean momentum."""
    momentum = F.col("momentum_pct")
    momentum_count = momentum.isNotNull().cast("int").alias("momentum_count")
    return build_close_measures(
        quotes, momentum.alias("momentum_sum"), momentum_count, *more
    )


def union_feed_measures(
    quote_measures: DataFrame, news_measures: DataFrame
) -> DataFrame:
    """Union both feeds' measures. A feed's totals are null in windows where it has no records."""
    return quote_measures.unionByName(news_measures, allowMissingColumns=True)


def compute_window_totals(measures: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Aggregate `measures` by `ticker`, `window_start` and `window_end`."""
    if not measures.isStreaming:
        return _compute_sliding_totals(
            _compute_pane_totals(measures, windows.pane), windows
        )
    return aggregate_by_window(with_window(measures, windows))


def with_window(measures: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Expand each row of `measures` into one row per `window` that contains it."""
    window = F.window(
        "timestamp",
        to_interval_string(windows.length),
        to_interval_string(windows.slide),
    )
    return measures.select("*", window)


def aggregate_by_window(windowed: DataFrame) -> DataFrame:
    """Aggregate measures with a `window` column by `ticker`, `window_start` and `window_end`."""
    totals = windowed.groupBy("ticker", "window").agg(*_measure_aggs(windowed))
    bounds = [
        F.col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return totals.select("ticker", *bounds, *totals.columns[2:])


def compute_tumbling_totals(
    measures: DataFrame, window_minutes: Sequence[int]
) -> DataFrame:
    """Aggregate `measures` over tumbling windows of each length in `window_minutes`, in one pass."""
    panes = _compute_pane_totals(measures, math.gcd(*window_minutes) * MINUTE)
    epoch_micros = F.unix_micros("timestamp")
    length_micros = F.col("window_minutes").cast("long") * to_micros(MINUTE)
    totals = (
        panes.withColumn("window_minutes", F.explode(F.lit(list(window_minutes))))
        .groupBy(
            "window_minutes",
            "ticker",
            (epoch_micros - F.pmod(epoch_micros, length_micros)).alias("start"),
        )
        .agg(*_measure_aggs(panes))
    )
    bounds = _window_bounds(F.col("start"), length_micros)
    return totals.select("window_minutes", "ticker", *bounds, *totals.columns[3:])


def _compute_pane_totals(measures: DataFrame, pane_length: timedelta) -> DataFrame:
    """Pre-aggregate `measures` by ticker and pane, returning measures that can be re-aggregated."""
    pane_start = period_start("timestamp", pane_length).alias("timestamp")
    panes = measures.groupBy("ticker", pane_start).agg(*_measure_aggs(measures))
    if "last_close" not in panes.columns:
        return panes
    return panes.withColumn(
        "close_order", F.when(F.col("quote_count") > 0, F.col("timestamp"))
    )


def _compute_sliding_totals(panes: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Aggregate panes into sliding windows.

    Each pane is shuffled to its block of consecutive windows (occasionally two blocks) and only
    then exploded into individual windows. This keeps the shuffle size from growing with window
    overlap, and keeps blocks small even for the highest-volume ticker.
    """
    windows_per_block = _WINDOW_LENGTHS_PER_BLOCK * windows.length // windows.slide
    first_idx = (
        time_bucket_index(shift("timestamp", -windows.length), windows.slide) + 1
    )
    last_idx = time_bucket_index("timestamp", windows.slide)
    block = F.col("block")
    blocks = F.sequence(
        first_idx - F.pmod(first_idx, F.lit(windows_per_block)),
        last_idx,
        F.lit(windows_per_block),
    )
    window_indices = F.sequence(
        F.greatest(first_idx, block), F.least(last_idx, block + windows_per_block - 1)
    )
    totals = (
        panes.withColumn("block", F.explode(blocks))
        .repartition("ticker", "block")
        .withColumn("number", F.explode(window_indices))
        .groupBy("ticker", "block", "number")
        .agg(*_measure_aggs(panes))
    )
    bounds = _window_bounds(
        F.col("number") * to_micros(windows.slide), F.lit(to_micros(windows.length))
    )
    return totals.select("ticker", *bounds, *totals.columns[3:])


def _measure_aggs(measures: DataFrame) -> list[Column]:
    aggs = [
        F.sum(name).alias(name)
        for name in measures.columns
        if name not in _NON_ADDITIVE_COLUMNS
    ]
    aggs += [
        F.max(name).alias(name)
        for name in FEED_MAX_TIME_COLUMNS
        if name in measures.columns
    ]
    if "last_close" in measures.columns:
        aggs.append(F.max_by("last_close", "close_order").alias("last_close"))
    return aggs


def _window_bounds(start_micros: Column, length_micros: Column) -> list[Column]:
    return [
        F.timestamp_micros(start_micros).alias("window_start"),
        F.timestamp_micros(start_micros + length_micros).alias("window_end"),
    ]


def mean_sentiment(score_col: str = "compound") -> Column:
    """Compute the mean news score from window totals."""
    return mean_from_fixed_point(F.col(score_col), F.col("news_count"))


def mean_momentum() -> Column:
    """Compute the mean of the non-null momentum values from window totals."""
    return F.try_divide("momentum_sum", "momentum_count")


def window_sentiment(
    scored_news: DataFrame, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Compute the news count and mean `compound` score per ticker and window."""
    totals = compute_window_totals(
        build_news_measures(scored_news, "compound"), windows
    )
    return totals.withColumn("avg_sentiment", mean_sentiment()).drop("compound")


def window_quotes(
    quotes: DataFrame, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Compute the quote count, last close by event time and mean momentum per ticker and window."""
    return compute_window_totals(build_quote_measures(quotes), windows).select(
        "ticker",
        "window_start",
        "window_end",
        "quote_count",
        "last_close",
        mean_momentum().alias("avg_momentum_pct"),
    )
