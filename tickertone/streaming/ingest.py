"""Streaming ingestion: publish polled data as messages and write messages to the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.times import utc_date
from tickertone.operators.message_checks import with_error_reason
from tickertone.operators.messages import parse_messages
from tickertone.operators.quotes import (
    POLL_KEY,
    select_best_bar_per_poll,
    filter_complete_bars,
)
from tickertone.schemas import (
    SEQUENCE_SCHEMA,
    DATE,
    MESSAGE_SCHEMA,
    QUOTE_SCHEMA,
    TEXT,
    TIME,
    record,
)
from tickertone.sources.stores import AppendTable
from tickertone.streaming.ledger import HourlyPartitionedTable
from tickertone.streaming.runner import Sink, StreamRun, start_fan_out

_BAR_STATE_SCHEMA = record(SEQUENCE_SCHEMA, ticker=TEXT, polled_at=TIME, bar_ts=TIME)


def start_bar_updates(
    bars: DataFrame, sinks: Sequence[Sink], run: StreamRun
) -> StreamingQuery:
    """Emit each poll's latest complete bar, and any bar that supersedes it, however late."""
    emitted_bars = HourlyPartitionedTable(
        bars.sparkSession, f"{run.checkpoint}/sent", _BAR_STATE_SCHEMA, "polled_at"
    )
    rank = F.struct("bar_ts", "seq")

    def select_bar_updates(batch_df: DataFrame) -> DataFrame:
        previous_ranks = (
            emitted_bars.around(batch_df)
            .groupBy(*POLL_KEY)
            .agg(F.max(rank).alias("to_beat"))
        )
        candidates = select_best_bar_per_poll(batch_df).join(
            previous_ranks, list(POLL_KEY), "left"
        )
        return candidates.filter(
            F.isnull("to_beat") | (rank > F.col("to_beat"))
        ).select(batch_df.columns)

    return start_fan_out(
        filter_complete_bars(bars),
        [*sinks, emitted_bars.append],
        run,
        prepare=select_bar_updates,
    )


def quote_archive(spark: SparkSession, path: str) -> AppendTable:
    """Open the long-term table of distinct quotes, partitioned by `quote_date`."""
    return AppendTable(spark, path, record(QUOTE_SCHEMA, quote_date=DATE), "quote_date")


def start_quote_archive(
    messages: DataFrame, archive: AppendTable, quarantine_path: str, run: StreamRun
) -> StreamingQuery:
    """Deduplicate and archive valid quotes, and quarantine invalid messages."""
    quarantine = AppendTable(
        messages.sparkSession, quarantine_path, record(MESSAGE_SCHEMA, reason=TEXT)
    )
    is_valid = F.col("reason").isNull()
    validated_df = with_error_reason(
        parse_messages(messages, QUOTE_SCHEMA), "timestamp"
    ).withColumns({name: F.when(~is_valid, F.col(name)) for name in ("key", "value")})

    def write_batch(batch_df: DataFrame, delivery_id: str) -> None:
        archive.append(
            _find_unarchived_quotes(batch_df.filter(is_valid), archive), delivery_id
        )
        if not batch_df.filter(~is_valid).isEmpty():
            quarantine.append(batch_df.filter(~is_valid), delivery_id)

    return start_fan_out(validated_df, [write_batch], run)


def _find_unarchived_quotes(quotes: DataFrame, archive: AppendTable) -> DataFrame:
    """Return the distinct `quotes` that are not yet in `archive`.

    The anti-join reads only the time range that `quotes` covers. Unlike watermark-based
    deduplication, this detects duplicates however late they arrive and never drops a late quote.
    """
    dated_quotes = quotes.select(
        *QUOTE_SCHEMA.names, utc_date("timestamp").alias("quote_date")
    )
    event_micros = F.unix_micros("timestamp")
    quote_struct = F.struct(*QUOTE_SCHEMA.names)
    dates, *bounds = dated_quotes.agg(
        F.collect_set("quote_date"), F.min(event_micros), F.max(event_micros)
    ).first()
    if not dates:
        return dated_quotes
    in_range = F.col("timestamp").between(
        *[F.timestamp_micros(F.lit(micros)) for micros in bounds]
    )
    archived_df = (
        archive.read(dates).filter(in_range).select(quote_struct.alias("stored"))
    )
    return dated_quotes.distinct().join(
        archived_df, quote_struct == F.col("stored"), "left_anti"
    )
