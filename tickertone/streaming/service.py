"""Emit open-window revisions and final signals from a single streaming query.

Two queries would have different micro-batch boundaries and so disagree on which records are late.
With one query, a final signal is by construction the last revision of its window.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.signal import SignalFormula
from tickertone.functions.times import to_micros
from tickertone.operators.history import SIGNAL_KEY
from tickertone.operators.signals import totals_to_signals
from tickertone.operators.windows import (
    FEED_MAX_TIME_COLUMNS,
    DEFAULT_LATENESS,
    SlidingWindows,
    union_feed_measures,
    build_news_measures,
    build_quote_measures,
    compute_window_totals,
)
from tickertone.schemas import SIGNAL_SCHEMA, TIME, record
from tickertone.streaming.runner import Sink, StreamRun, start_stateful_query
from tickertone.streaming.signals import apply_watermark

# State holds the latest revision of each open window, plus one row with each feed's max event time.
_WINDOW_STATE_SCHEMA = record(
    SIGNAL_SCHEMA, **dict.fromkeys(FEED_MAX_TIME_COLUMNS, TIME)
)


def start_signal_service(
    quotes: DataFrame,
    scored_news: DataFrame,
    revision_sinks: Sequence[Sink],
    final_sinks: Sequence[Sink],
    run: StreamRun,
    windows: SlidingWindows = SlidingWindows(),
    lateness: timedelta = DEFAULT_LATENESS,
    formula: SignalFormula = SignalFormula(),
) -> StreamingQuery:
    """Write each update of an open window to `revision_sinks`, and the final one to `final_sinks`.

    A window is final once both feeds are `lateness` past its end. Until then, only windows with
    data from both feeds are kept in the state table: a few per ticker, however long a feed is idle.
    """
    measures = build_quote_measures(quotes), build_news_measures(
        scored_news, "compound"
    )
    feeds = [
        apply_watermark(feed.withColumn(time_col, F.col("timestamp")), lateness)
        for feed, time_col in zip(measures, FEED_MAX_TIME_COLUMNS, strict=True)
    ]

    def route_signals(batch_df: DataFrame, delivery_id: str) -> None:
        for is_final, sinks in ((False, revision_sinks), (True, final_sinks)):
            signals = batch_df.filter(F.col("is_final") == is_final).drop("is_final")
            if not signals.isEmpty():
                for sink in sinks:
                    sink(signals, delivery_id)

    totals = compute_window_totals(union_feed_measures(*feeds), windows)
    step = partial(_update_window_state, lateness, formula)
    return start_stateful_query(
        totals, step, _WINDOW_STATE_SCHEMA, [route_signals], run, "update"
    )


def _update_window_state(
    lateness: timedelta, formula: SignalFormula, changed: DataFrame, held: DataFrame
) -> tuple[DataFrame, DataFrame]:
    max_time_exprs = [
        F.max(time_col).alias(time_col) for time_col in FEED_MAX_TIME_COLUMNS
    ]
    max_times_df = (
        changed.select(*FEED_MAX_TIME_COLUMNS)
        .union(held.select(*FEED_MAX_TIME_COLUMNS))
        .agg(*max_time_exprs)
    )
    was_final = _is_final(held.agg(*max_time_exprs), lateness)
    is_final = _is_final(max_times_df, lateness)
    revisions = totals_to_signals(changed, formula).filter(~was_final)
    unchanged_df = held.dropna(subset="ticker").join(revisions, SIGNAL_KEY, "left_anti")
    current_df = revisions.unionByName(unchanged_df.select(SIGNAL_SCHEMA.names))
    output_df = revisions.withColumn("is_final", F.lit(False)).unionByName(
        current_df.filter(is_final).withColumn("is_final", F.lit(True))
    )
    return output_df, current_df.filter(~is_final).unionByName(
        max_times_df, allowMissingColumns=True
    )


def _is_final(max_times_df: DataFrame, lateness: timedelta) -> Column:
    max_times_micros = max_times_df.select(
        *map(F.unix_micros, FEED_MAX_TIME_COLUMNS)
    ).first()
    if None in tuple(max_times_micros):
        return F.lit(False)
    return F.unix_micros("window_end") <= min(max_times_micros) - to_micros(lateness)
