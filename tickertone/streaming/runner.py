"""Run streaming queries that can be stopped at any point without data loss or duplicates."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickertone.functions.times import to_interval_string
from tickertone.session import is_local
from tickertone.sources.stores import SnapshotTable
from tickertone.sources.topics import Topic

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_AQE_SETTING = "spark.sql.adaptive.enabled"

# To support chained stateful operators, Spark by default starts dropping late records one
# micro-batch after their window closes. No query here chains them; closed windows must not change.
_SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

# Receives the rows of one micro-batch and a delivery ID that is stable across retries.
Sink = Callable[[DataFrame, str], None]

# Maps (micro-batch, previous state) to (output rows, next state).
StatefulStep = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location, trigger interval and Spark config overrides for a streaming query.

    Without a `trigger`, the query processes all available input and then stops.
    """

    checkpoint: str
    trigger: timedelta | None = None
    settings: Mapping[str, str] = field(default_factory=dict)


def make_topic_sink(
    topic: Topic,
    schema: StructType,
    order: Sequence[str] = (),
    identity: Sequence[str] = (),
) -> Sink:
    """Return a sink that publishes the `schema` fields as messages, sorted by `order`."""
    return lambda rows, delivery: topic.publish(rows, schema, delivery, order, identity)


def console_sink(rows: DataFrame, delivery: str) -> None:
    """Print every row without truncation, fetching one partition at a time to the driver."""
    print(f"Delivery {delivery}", " | ".join(rows.columns), sep="\n")
    cells = [
        F.coalesce(F.col(name).cast("string"), F.lit("NULL")) for name in rows.columns
    ]
    for (line,) in rows.select(F.concat_ws(" | ", *cells)).toLocalIterator():
        print(line)


def start_fan_out(
    stream: DataFrame,
    sinks: Sequence[Sink],
    run: StreamRun,
    mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Write `stream` to all `sinks` from one query, so input is read and state is stored only once.

    `prepare` transforms each micro-batch before it is passed to the sinks.
    """
    return _start_query(
        stream,
        lambda batch_df, batch_id: _write_to_sinks(prepare(batch_df), sinks, batch_id),
        run,
        mode,
    )


def start_stateful_query(
    stream: DataFrame,
    step: StatefulStep,
    state_schema: StructType,
    sinks: Sequence[Sink],
    run: StreamRun,
    mode: str = "append",
) -> StreamingQuery:
    """Run `step` on each micro-batch, with a state table stored in the checkpoint directory.

    A step is ordinary DataFrame code, so it can split hot keys. State is versioned by micro-batch,
    so a retry reads the same state as the first attempt. Each batch rewrites it in full, which
    suits a few rows per ticker; for more, use Spark's state store or an `HourlyPartitionedTable`.
    """
    state_table = SnapshotTable(
        stream.sparkSession, f"{run.checkpoint}/memory", state_schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _cached(batch_df):
            output_df, next_state_df = step(batch_df, state_table.read(batch_id - 1))
            _write_to_sinks(output_df, sinks, batch_id)
            state_table.replace(next_state_df, batch_id)

    return _start_query(stream, process_batch, run, mode)


def finish(
    query: StreamingQuery,
    on_progress: Callable[[], None] | None = None,
    feeders: Sequence[StreamingQuery] = (),
) -> None:
    """Wait for `query` or any upstream query in `feeders` to terminate, then stop them all.

    While waiting, `on_progress` is called within a second of each new progress report. Any query
    failure is propagated. An interrupt stops all queries cleanly.
    """
    last_progress_ts = None
    try:
        while not query.awaitTermination(1) and all(
            upstream.isActive for upstream in feeders
        ):
            if (
                on_progress
                and (progress := query.lastProgress)
                and progress.timestamp != last_progress_ts
            ):
                last_progress_ts = progress.timestamp
                on_progress()
    finally:
        for streaming_query in (query, *feeders):
            streaming_query.stop()
    for upstream in feeders:
        upstream.awaitTermination()


def _write_to_sinks(rows: DataFrame, sinks: Sequence[Sink], batch_id: int) -> None:
    # Batch IDs restart with a new checkpoint, so the delivery ID also includes its query ID.
    query_id = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    with _cached(rows):
        # count() evaluates every partition, which commits state even if all sinks skip the batch.
        if rows.count():
            for sink in sinks:
                sink(rows, f"{query_id}-{batch_id:010d}")


def _start_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    run: StreamRun,
    mode: str,
) -> StreamingQuery:
    spark = stream.sparkSession
    # Spark disables adaptive query execution (AQE) for stateful queries, but foreachBatch runs
    # batch jobs, which need it to split skewed joins and size output files.
    aqe_conf = {_AQE_SETTING: spark.conf.get(_AQE_SETTING)}

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        with _override_conf(batch_df.sparkSession, aqe_conf):
            process_batch(batch_df, batch_id)

    has_trigger = run.trigger is not None
    trigger_options = (
        {"processingTime": to_interval_string(run.trigger)}
        if has_trigger
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch_with_aqe)
        .trigger(**trigger_options)
    )
    # A query copies the session config on start, so the original values can be restored right away.
    with _override_conf(
        spark,
        {
            **_get_state_store_defaults(spark),
            **_SINGLE_WATERMARK_SETTINGS,
            **run.settings,
        },
    ):
        return writer.option("checkpointLocation", run.checkpoint).start()


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the streaming state settings that are not set in the session."""
    defaults = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    else:
        defaults["spark.sql.streaming.stateStore.providerClass"] = (
            ROCKSDB_STATE_STORE_PROVIDER
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
