"""Deduplicate news articles across polls using Spark's state store.

Each article's state holds the poll-time intervals in which it appeared. A trigger reads and writes
state only for the articles in its input. State expires on processing time, so a poll with an
incorrect timestamp cannot affect expiry.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickertone.functions.times import DAY, HOUR, to_micros, time_bucket_index
from tickertone.operators import articles
from tickertone.schemas import LONG, record
from tickertone.streaming.runner import Sink, StreamRun, start_fan_out

# With state timeouts set, Spark would otherwise run empty micro-batches indefinitely.
_DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def start_news_deduplication(
    polls: DataFrame,
    sinks: Sequence[Sink],
    run: StreamRun,
    dedup_window: timedelta = DAY,
    poll_delay: timedelta = HOUR,
) -> StreamingQuery:
    """Emit each article when first seen, and again after an absence longer than `dedup_window`.

    An article's state expires once no poll has included it for `dedup_window` plus `poll_delay`.
    """
    occurrences = articles.flatten_articles(polls).withColumns(
        {
            "article": F.sha2(F.to_json(articles.article_key()), 256),
            "period": time_bucket_index("polled_at", dedup_window),
            "polled_at": F.unix_micros("polled_at"),
        }
    )
    preaggregated_df = _preaggregate_occurrences(occurrences.drop("article_id")).drop(
        "period"
    )
    deduplicated_df = _deduplicate_occurrences(
        preaggregated_df, dedup_window, dedup_window + poll_delay
    )
    news = articles.to_news_records(
        deduplicated_df.withColumn("polled_at", F.timestamp_micros("polled_at"))
    )
    return start_fan_out(news, sinks, replace(run, settings=_DISABLE_NO_DATA_BATCHES))


def _preaggregate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Keep the first occurrence per article and period in each Arrow batch, adding `last_seen`.

    Later occurrences in a period are always duplicates, so dropping them here reduces the shuffle
    for frequently listed articles.
    """
    sort_keys = [(name, "ascending") for name in articles.SIGHTING_ORDER]

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch]).sort_by(sort_keys)
            indexed = rows.append_column("row", pa.array(np.arange(len(rows))))
            grouped = indexed.group_by(["article", "period"], use_threads=False)
            bounds = grouped.aggregate([("row", "min"), ("polled_at", "max")])
            first_rows = rows.take(bounds["row_min"])
            yield from first_rows.append_column(
                "last_seen", bounds["polled_at_max"]
            ).to_batches()

    return occurrences.mapInArrow(
        preaggregate, record(occurrences.schema, last_seen=LONG)
    )


def _deduplicate_occurrences(
    occurrences: DataFrame, dedup_window: timedelta, state_ttl: timedelta
) -> DataFrame:
    """Drop pre-aggregated occurrences within `dedup_window` of their article's known intervals."""
    max_gap = to_micros(dedup_window)
    sort_cols = articles.SIGHTING_ORDER
    # Most articles have only one or two rows. Per-group column lookup, type inference and index
    # construction in pandas would cost far more than the deduplication itself, so use plain arrays.
    output_cols = pd.Index(["json"])

    def update_article_state(
        _, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        intervals, new_payloads = state.get[0] if state.exists else [], []
        parsed = {
            payload: json.loads(payload)
            for pdf in pdfs
            for _, payload in pdf.to_numpy().tolist()
        }
        for payload in sorted(
            parsed, key=lambda payload: [parsed[payload][name] for name in sort_cols]
        ):
            start, end = parsed[payload]["polled_at"], parsed[payload]["last_seen"]
            to_merge = [
                span
                for span in intervals
                if span[0] - max_gap <= end and start <= span[1] + max_gap
            ]
            if not to_merge:
                new_payloads.append(payload)
            endpoints = [start, end, *(ts for span in to_merge for ts in span)]
            intervals = [span for span in intervals if span not in to_merge] + [
                [min(endpoints), max(endpoints)]
            ]
        state.update((intervals,))
        state.setTimeoutDuration(max(state_ttl // timedelta(milliseconds=1), 1))
        if new_payloads:
            yield pd.DataFrame(
                np.array(new_payloads, dtype=object), columns=output_cols, dtype=object
            )

    # Every column adds a conversion per article, so serialize each occurrence to one JSON string.
    payload_schema = occurrences.drop("article").schema
    deduplicated_df = (
        occurrences.select(
            "article", F.to_json(F.struct(*payload_schema.names)).alias("json")
        )
        .groupBy("article")
        .applyInPandasWithState(
            update_article_state,
            "json string",
            "spells array<array<long>>",
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )
    return deduplicated_df.select(
        F.inline(F.array(F.from_json("json", payload_schema)))
    )
