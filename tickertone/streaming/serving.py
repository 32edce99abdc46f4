"""Consumers of the signal topic: the dashboard, the latest signal per ticker, and alerts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.operators import dashboard
from tickertone.operators.history import get_latest_per_ticker
from tickertone.operators.ordered import with_preceding_aggregate
from tickertone.schemas import SEQUENCE_SCHEMA, SIGNAL_SCHEMA, TEXT, TIME, record
from tickertone.sources.stores import SnapshotTable
from tickertone.sources.tables import create_empty_df
from tickertone.streaming.runner import (
    Sink,
    StreamRun,
    start_fan_out,
    start_stateful_query,
)

ALERT_SCHEMA = record(
    SEQUENCE_SCHEMA, ticker=TEXT, window_start=TIME, previous_signal=TEXT, signal=TEXT
)

_CARD_SCHEMA = record(SEQUENCE_SCHEMA, ticker=TEXT, window_start=TIME, signal=TEXT)


class DashboardStore:
    """Snapshot tables for the dashboard's `buffer` and named `views`, under one directory."""

    _VIEWS = (dashboard.cards, dashboard.trends, dashboard.feed)

    def __init__(self, spark: SparkSession, path: str):
        schema = record(SEQUENCE_SCHEMA, SIGNAL_SCHEMA, appended_at=TIME)
        empty_df = create_empty_df(spark, schema)
        self.buffer = SnapshotTable(spark, f"{path}/buffer", schema)
        self.views = {
            view.__name__: SnapshotTable(
                spark, f"{path}/{view.__name__}", view(empty_df).schema
            )
            for view in self._VIEWS
        }

    def follow(
        self, messages: DataFrame, size: int, arrival: Column, run: StreamRun
    ) -> StreamingQuery:
        """Start a query that buffers the last `size` signals in `messages` and refreshes the views.

        Each refresh reads the new messages and the buffer. Replaying messages is idempotent.
        """

        def refresh(batch_df: DataFrame, delivery_id: str) -> None:
            candidates = batch_df.unionByName(self.buffer.read())
            self.buffer.replace(dashboard.get_latest_signals(candidates, size, arrival))
            for view in self._VIEWS:
                self.views[view.__name__].replace(view(self.buffer.read()))

        select_recent = partial(dashboard.recent_signals, size=size, arrival=arrival)
        return start_fan_out(messages, [refresh], run, prepare=select_recent)


def start_latest_signals(
    signals: DataFrame, table: SnapshotTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each ticker's latest signal into `table`, handling duplicate and out-of-order rows."""

    def upsert(batch_df: DataFrame, delivery_id: str) -> None:
        table.replace(get_latest_per_ticker(batch_df.unionByName(table.read())))

    return start_fan_out(signals, [upsert], run)


def start_alerts(
    signals: DataFrame, sinks: list[Sink], run: StreamRun
) -> StreamingQuery:
    """Emit an alert when a ticker's latest signal is superseded by one with a different label."""
    labelled_signals = signals.dropna(subset="signal").select(_CARD_SCHEMA.names)
    return start_stateful_query(
        labelled_signals, label_changes, _CARD_SCHEMA, sinks, run
    )


def label_changes(signals: DataFrame, cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Detect label changes in arrival order and return the alerts and the updated `cards`.

    `cards` holds the latest signal per ticker. Each signal is compared with its latest predecessor
    by window and arrival, so a running maximum avoids iterating over each ticker's messages.
    """
    card = F.col("card")
    previous_card = F.col("shown")
    combined_df = (
        signals.withColumn("turn", F.lit(1))
        .unionByName(cards.withColumn("turn", F.lit(0)))
        .withColumn("card", F.struct("window_start", "seq", "signal"))
    )
    alerts = (
        with_preceding_aggregate(
            combined_df, ["ticker"], ["turn", "seq"], F.max, "card", "shown"
        )
        .filter((card > previous_card) & (card["signal"] != previous_card["signal"]))
        .withColumn("previous_signal", previous_card["signal"])
    )
    return alerts.select(ALERT_SCHEMA.names), get_latest_per_ticker(
        signals.unionByName(cards)
    )
