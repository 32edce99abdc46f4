"""Compute signals from streams of quotes and scored news.

Both feeds share one windowed aggregation, so there is one state store and no stream-stream join.
This also allows revisions in update mode, which Spark does not support after such a join.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickertone.functions.signal import SignalFormula
from tickertone.functions.times import to_interval_string
from tickertone.operators.history import with_window_date
from tickertone.operators.records import create_constant_rows
from tickertone.operators.signals import build_feed_measures, totals_to_signals
from tickertone.operators.windows import (
    DEFAULT_LATENESS,
    SlidingWindows,
    union_feed_measures,
    build_news_measures,
    build_quote_measures,
    compute_window_totals,
)
from tickertone.schemas import DATE, SIGNAL_SCHEMA, TEXT, TIME, record
from tickertone.sources.stores import AppendTable, SnapshotTable
from tickertone.streaming.runner import Sink, StreamRun, finish, start_fan_out


def apply_watermark(
    records: DataFrame, lateness: timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Set a watermark on `timestamp` with a delay threshold of `lateness`."""
    return records.withWatermark("timestamp", to_interval_string(lateness))


class FeedProgressTracker:
    """Track each feed's maximum event time across query restarts.

    Spark checkpoints only the minimum of a query's watermarks. After a restart, a feed that was
    ahead would keep windows open until its next record. Each run therefore starts with a heartbeat
    per feed: a record with no measures at that feed's maximum event time. These times are persisted
    while the query runs, so they also survive a killed process.
    """

    def __init__(self, spark: SparkSession, run: StreamRun):
        schema = record(feed=TEXT, timestamp=TIME)
        heartbeat_table = AppendTable(spark, f"{run.checkpoint}/feed_clocks", schema)
        self._table = SnapshotTable(spark, f"{run.checkpoint}/feed_times", schema)
        self._saved: dict[str, int] = {}
        if self._table.exists():
            max_times_df = self._table.read()
            heartbeat_table.append(max_times_df, uuid4().hex)
            self._saved = dict(
                max_times_df.select("feed", F.unix_micros("timestamp")).collect()
            )
        self._ticks = heartbeat_table.subscribe()

    def follow(self, feed: str, measures: DataFrame) -> DataFrame:
        """Union `measures` with the heartbeats for `feed` and observe the maximum event time."""
        heartbeats = self._ticks.filter(F.col("feed") == feed).drop("feed")
        max_time = F.unix_micros(F.max("timestamp")).alias("newest")
        return measures.unionByName(heartbeats, allowMissingColumns=True).observe(
            feed, max_time
        )

    def save(self, query: StreamingQuery) -> None:
        """Persist the maximum event times seen by `query` for its next run, if they changed."""
        max_times = dict(self._saved)
        for progress in query.recentProgress:
            for feed, (max_time,) in progress.observedMetrics.items():
                if max_time is not None:
                    max_times[feed] = max(max_time, max_times.get(feed, max_time))
        heartbeats = [
            F.struct(F.lit(feed), F.timestamp_micros(F.lit(micros)))
            for feed, micros in max_times.items()
        ]
        if max_times != self._saved:
            max_times_df = create_constant_rows(
                self._table.spark, F.inline(F.array(*heartbeats))
            )
            self._table.replace(max_times_df.toDF("feed", "timestamp"))
            self._saved = max_times


def compute_final_totals(
    quotes: DataFrame,
    scored_news: DataFrame,
    windows: SlidingWindows = SlidingWindows(),
    lateness: timedelta = DEFAULT_LATENESS,
    tracker: FeedProgressTracker | None = None,
) -> DataFrame:
    """Compute window totals for append mode.

    Each window is emitted once, when both feeds are `lateness` past its end.
    """
    feeds = {
        "quotes": build_quote_measures(quotes),
        "news": build_news_measures(scored_news, "compound"),
    }
    if tracker:
        feeds = {
            feed: tracker.follow(feed, measures) for feed, measures in feeds.items()
        }
    watermarked_feeds = [
        apply_watermark(measures, lateness) for measures in feeds.values()
    ]
    return compute_window_totals(union_feed_measures(*watermarked_feeds), windows)


def run_final_signals(
    quotes: DataFrame,
    scored_news: DataFrame,
    sinks: Sequence[Sink],
    run: StreamRun,
    windows: SlidingWindows = SlidingWindows(),
    lateness: timedelta = DEFAULT_LATENESS,
    formula: SignalFormula = SignalFormula(),
    wait: Callable[[StreamingQuery, Callable[[], None]], None] = finish,
) -> None:
    """Write each window's final signal to `sinks`, blocking until the query ends or is stopped."""
    tracker = FeedProgressTracker(quotes.sparkSession, run)
    totals = compute_final_totals(quotes, scored_news, windows, lateness, tracker)
    query = start_fan_out(totals_to_signals(totals, formula), sinks, run)
    try:
        wait(query, lambda: tracker.save(query))
    finally:
        tracker.save(query)


def compute_provisional_totals(
    quotes: DataFrame,
    scored_news: DataFrame,
    windows: SlidingWindows = SlidingWindows(),
    lateness: timedelta = DEFAULT_LATENESS,
) -> DataFrame:
    """Compute window totals for update mode, emitting each window whenever it changes.

    Either feed can advance the watermark, so state stays small while the other is idle.
    """
    return compute_window_totals(
        apply_watermark(build_feed_measures(quotes, scored_news), lateness), windows
    )


def open_history_table(
    spark: SparkSession, path: str, schema: StructType = SIGNAL_SCHEMA
) -> AppendTable:
    """Open an append-only signal history table with `schema`, partitioned by `window_date`."""
    return AppendTable(spark, path, record(schema, window_date=DATE), "window_date")


def make_history_sink(history: AppendTable) -> Sink:
    """Return a sink that appends signals to `history`."""
    return lambda signals, delivery_id: history.append(
        with_window_date(signals), delivery_id
    )
