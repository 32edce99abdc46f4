"""Jobs that build dashboard views from the latest signal topic messages or the signal history."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import dashboard
from tickertone.plans.workspace import Workspace
from tickertone.session import materialize
from tickertone.settings import DEFAULT_SETTINGS, Settings
from tickertone.streaming.serving import DashboardStore


def recent_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the dashboard buffer: the latest parseable signal messages by arrival order.

    If `dashboard_dir` is set, read the buffer from `stream_dashboard_buffer` instead of the topic.
    """
    if settings.dashboard_dir:
        buffer = DashboardStore(spark, settings.dashboard_dir).buffer.read()
    else:
        topic = Workspace(spark, data_dir, settings).source_topic("signal")
        buffer = dashboard.recent_signals(
            topic.read(), settings.buffer_size, topic.arrival()
        )
    return buffer.drop("appended_at")


def dashboard_cards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one card per buffered ticker: its latest signal with color and formatted metrics."""
    return dashboard.cards(recent_signals(spark, data_dir, settings))


def dashboard_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each buffered ticker's sentiment and momentum time series, oldest first."""
    return dashboard.trends(recent_signals(spark, data_dir, settings))


def dashboard_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the buffered messages as a numbered feed, latest window first."""
    return dashboard.feed(recent_signals(spark, data_dir, settings))


def history_cards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one card per ticker in the stored history, including those evicted from the buffer."""
    return dashboard.cards(Workspace(spark, data_dir, settings).table("signal_history"))


def history_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each ticker's full sentiment and momentum history, one point per window."""
    workspace = Workspace(spark, data_dir, settings)
    signals = materialize(
        workspace.current_signals("avg_sentiment", "avg_momentum_pct")
    )
    return dashboard.distributed_trends(signals)
