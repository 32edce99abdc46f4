"""Batch jobs that compute signals and their inputs from stored quotes and news."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.times import MICROSECOND, shift, utc_date
from tickertone.operators import signals, windows
from tickertone.operators.history import (
    CHRONOLOGICAL_ORDER,
    SIGNAL_KEY,
    with_window_date,
)
from tickertone.operators.records import filter_valid_events
from tickertone.plans.ingest import publish_news, publish_quotes
from tickertone.plans.workspace import Workspace
from tickertone.schemas import SIGNAL_SCHEMA
from tickertone.settings import DEFAULT_SETTINGS, Settings
from tickertone.sources.stores import DatePartitionedTable, collect_distinct_dates

TUMBLING_MINUTES = (15, 60, 1440)


def compute_signals_from_archive(workspace: Workspace) -> DataFrame:
    """Compute signals from the archived quotes and news."""
    quotes = workspace.table("market_quotes")
    settings = workspace.settings
    return signals.compute_signals(
        quotes, workspace.scored_news(), settings.windows, settings.formula
    )


def _write_history(
    workspace: Workspace, new_signals: DataFrame
) -> DatePartitionedTable:
    updates = with_window_date(new_signals)
    table = DatePartitionedTable(
        workspace.spark,
        workspace.computed_history("signals"),
        updates.schema,
        "window_date",
    )
    table.upsert(updates, SIGNAL_KEY)
    return table


def _utc_date_range(start: Column | str, end: Column | str) -> Column:
    return F.sequence(utc_date(start), utc_date(end))


def market_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Combine archived news sentiment and price momentum into a signal per ticker and window.

    A window needs both news and quotes to produce a signal. Signals are upserted into the history
    table, replacing earlier rows for the same windows, and the full history is returned. A history
    written with a different window configuration is rejected.
    """
    workspace = Workspace(spark, data_dir, settings)
    return (
        _write_history(workspace, compute_signals_from_archive(workspace))
        .read()
        .select(SIGNAL_SCHEMA.names)
    )


def polls_to_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the full pipeline: convert raw polls to messages, then compute, store and publish signals.

    Every stage is idempotent, so an interrupted job can be rerun. Only the dates affected by
    these polls are read from the topics and recomputed. The full history is returned.
    """
    workspace = Workspace(spark, data_dir, settings)
    timestamps = (
        publish_quotes(workspace)
        .select("timestamp")
        .union(publish_news(workspace).select("timestamp"))
    )
    date_range = _utc_date_range(
        shift("timestamp", -settings.window), shift("timestamp", settings.window)
    )
    affected_dates = sorted(
        collect_distinct_dates(
            timestamps.select(F.explode(date_range).alias("day")), "day"
        )
    )

    quotes = workspace.quote_feed(workspace.published("quote", affected_dates))
    news = workspace.news_feed(workspace.published("news", affected_dates))
    required_dates = _utc_date_range("window_start", shift("window_end", -MICROSECOND))
    is_complete = (
        F.size(
            F.array_except(required_dates, F.lit(affected_dates).cast("array<date>"))
        )
        == 0
    )
    new_signals = signals.compute_signals(
        quotes, news, settings.windows, settings.formula
    ).filter(is_complete)
    history = _write_history(workspace, new_signals)
    workspace.target_topic("signal").publish(
        history.read(affected_dates), SIGNAL_SCHEMA, order=CHRONOLOGICAL_ORDER
    )
    return history.read().select(SIGNAL_SCHEMA.names)


def window_sentiment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Average the headline scores per ticker and window, whether or not there are quotes."""
    workspace = Workspace(spark, data_dir, settings)
    return windows.window_sentiment(workspace.scored_news(), settings.windows)


def window_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the last close and mean momentum per ticker and window, whether or not there is news."""
    workspace = Workspace(spark, data_dir, settings)
    return windows.window_quotes(workspace.table("market_quotes"), settings.windows)


def fused_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return both feeds' record counts and aggregates for each signal, without the label."""
    workspace = Workspace(spark, data_dir, settings)
    measures = signals.build_feed_measures(
        workspace.table("market_quotes"), workspace.scored_news()
    )
    totals = windows.compute_window_totals(measures, settings.windows).filter(
        signals.has_both_feeds()
    )
    window_metrics = signals.with_signal(totals, settings.formula)
    return window_metrics.select(
        *SIGNAL_SCHEMA.names, "news_count", "quote_count"
    ).drop("signal")


def fusion_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the windows with both feeds, only news or only quotes, per ticker and day."""
    workspace = Workspace(spark, data_dir, settings)
    quotes = workspace.table("market_quotes")
    news = workspace.table("market_news")
    return signals.fusion_coverage(quotes, news, settings.windows)


def tumbling_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute signals over 15-minute, hourly and daily tumbling windows."""
    workspace = Workspace(spark, data_dir, settings)
    quotes = workspace.table("market_quotes")
    return signals.compute_tumbling_signals(
        quotes, workspace.scored_news(), TUMBLING_MINUTES, settings.formula
    )


def phrase_signal_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the signals that would change if the lexicon's two-word phrases were enabled."""
    workspace = Workspace(spark, data_dir, settings)
    news = filter_valid_events(workspace.text_table("market_news"))
    scored_news = workspace.lexicon_scorer().score_both_ways(
        news, "headline", "old", "new"
    )
    quotes = workspace.table("market_quotes")
    return signals.find_changed_signals(
        quotes, scored_news, settings.windows, settings.formula
    )
