"""Jobs that maintain the signal history and report on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import history
from tickertone.operators.history import SIGNAL_KEY, with_window_date
from tickertone.operators.messages import decode_signals
from tickertone.plans.signals import compute_signals_from_archive
from tickertone.plans.workspace import Workspace
from tickertone.schemas import SIGNAL_SCHEMA
from tickertone.session import materialize
from tickertone.settings import DEFAULT_SETTINGS, Settings
from tickertone.sources.stores import DatePartitionedTable, overwrite_date_partitions

_MEASURE_COLUMNS = ("avg_sentiment", "avg_momentum_pct")


def _get_or_create_history_table(
    workspace: Workspace, name: str, seed: DataFrame
) -> DatePartitionedTable:
    """Return the date-partitioned history table `name`, creating it from `seed` if missing."""
    seed_with_date = with_window_date(seed)
    table = DatePartitionedTable(
        workspace.spark,
        workspace.history_path(name),
        seed_with_date.schema,
        "window_date",
    )
    if not table.exists():
        table.replace_dates(seed_with_date)
    return table


def compact_signal_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compact the append-only history into a date-partitioned copy, one row per ticker and window."""
    workspace = Workspace(spark, data_dir, settings)
    signals = with_window_date(workspace.current_signals())
    return overwrite_date_partitions(
        signals, workspace.history_path("compacted_signals"), "window_date"
    )


def upsert_signal_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the latest revisions from the signal topic into a stored copy of the history.

    Only date partitions with incoming messages are rewritten. `action` indicates whether this
    upsert inserted, replaced or kept each signal.
    """
    workspace = Workspace(spark, data_dir, settings)
    table = _get_or_create_history_table(
        workspace, "revised_signals", workspace.current_signals()
    )
    existing_keys = table.read().select(*SIGNAL_KEY, F.lit("replaced").alias("action"))
    revisions = materialize(
        history.current_signals(decode_signals(workspace.messages("signal")))
    )
    table.upsert(with_window_date(revisions), SIGNAL_KEY)
    changes = revisions.select(SIGNAL_KEY).join(existing_keys, SIGNAL_KEY, "left")
    changes = changes.fillna("inserted", "action")
    merged = table.read().join(changes, SIGNAL_KEY, "left").fillna("kept", "action")
    return merged.select(*SIGNAL_SCHEMA.names, "action")


def backfill_signal_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute signals from the archives and overwrite their date partitions in a history copy."""
    workspace = Workspace(spark, data_dir, settings)
    stored = workspace.current_signals().select(
        *SIGNAL_SCHEMA.names, F.lit("history").alias("origin")
    )
    table = _get_or_create_history_table(workspace, "backfilled_signals", stored)
    recomputed = compute_signals_from_archive(workspace).withColumn(
        "origin", F.lit("backfill")
    )
    table.replace_dates(with_window_date(recomputed))
    return table.read().select(*SIGNAL_SCHEMA.names, "window_date", "origin")


def latest_signal(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each ticker's latest stored signal and its lag in minutes behind the latest overall."""
    return history.compute_staleness(
        Workspace(spark, data_dir, settings).table("signal_history")
    )


def relabel_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rescore and relabel the stored signals using the weights and thresholds in `settings`."""
    signals = Workspace(spark, data_dir, settings).current_signals()
    scored = history.with_score(signals.drop("seq"), settings.formula)
    return scored.withColumn("signal", settings.formula.classify(F.col("score")))


def signal_label_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the stored signals whose label does not match the current signal formula."""
    workspace = Workspace(spark, data_dir, settings)
    return history.find_mislabelled(workspace.table("signal_history"), settings.formula)


def signal_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group each ticker's consecutive windows with the same signal into episodes."""
    workspace = Workspace(spark, data_dir, settings)
    signals = workspace.current_signals("window_end", "signal", "last_close")
    return history.find_episodes(materialize(signals), settings.windows)


def signal_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure signal stability as the transition frequency between each pair of labels."""
    workspace = Workspace(spark, data_dir, settings)
    return history.transitions(workspace.current_signals("signal"), settings.windows)


def market_breadth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute market breadth per window from the counts of bullish and bearish tickers."""
    workspace = Workspace(spark, data_dir, settings)
    return history.breadth(workspace.current_signals("signal"), settings.windows)


def top_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the most bullish and the most bearish tickers of every window by composite score."""
    workspace = Workspace(spark, data_dir, settings)
    return history.rank_strongest_signals(
        workspace.current_signals(*_MEASURE_COLUMNS), settings.places, settings.formula
    )


def sentiment_divergence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count windows per ticker and day where sentiment and momentum diverge, which labels mask."""
    return history.compute_divergence(
        Workspace(spark, data_dir, settings).current_signals(*_MEASURE_COLUMNS)
    )
