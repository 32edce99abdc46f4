"""Streaming jobs.

Each job processes the available input, stops, and returns its output; with `live` it runs
continuously instead. A job restarted with the same `output_dir` resumes from its checkpoint.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import lateness, news_impact, quotes, windows
from tickertone.operators.history import CHRONOLOGICAL_ORDER, current_signals
from tickertone.operators.keyed import last_per_key
from tickertone.operators.messages import decode_events, decode_quotes, decode_signals
from tickertone.operators.signals import totals_to_signals
from tickertone.plans.messages import TOPIC_LABELS, union_topics
from tickertone.plans.workspace import Workspace
from tickertone.schemas import (
    SEQUENCE_SCHEMA,
    EVENT_SCHEMA,
    INT,
    MESSAGE_SCHEMA,
    NEWS_SCHEMA,
    QUOTE_SCHEMA,
    SIGNAL_SCHEMA,
    record,
)
from tickertone.settings import DEFAULT_SETTINGS, Settings
from tickertone.sources.stores import AppendTable, SnapshotTable
from tickertone.streaming import (
    fresh_news,
    ingest,
    priced_news,
    replay,
    service,
    serving,
    signals,
)
from tickertone.streaming.runner import (
    Sink,
    StreamRun,
    console_sink,
    start_fan_out,
    make_topic_sink,
)

_FEEDS = ("quote", "news")


def _subscribe(workspace: Workspace) -> list[DataFrame]:
    return [workspace.message_stream(kind) for kind in _FEEDS]


def _build_signal_sinks(workspace: Workspace) -> list[Sink]:
    topic_sink = make_topic_sink(
        workspace.target_topic("signal"), SIGNAL_SCHEMA, CHRONOLOGICAL_ORDER
    )
    return [topic_sink] if workspace.settings.quiet else [topic_sink, console_sink]


def _read_latest_revisions(workspace: Workspace) -> DataFrame:
    return current_signals(decode_signals(workspace.published("signal"))).drop("seq")


def _decode_feeds(
    workspace: Workspace, message_streams: list[DataFrame], run: StreamRun
) -> tuple[DataFrame, DataFrame]:
    quote_messages, news_messages = message_streams
    return workspace.quote_feed(quote_messages), workspace.news_stream(
        news_messages, run
    )


def _run_signal_job(
    workspace: Workspace, message_streams: list[DataFrame], history_sink: Sink
) -> None:
    run = workspace.stream_run("market_signals")
    signals.run_final_signals(
        *_decode_feeds(workspace, message_streams, run),
        sinks=[history_sink, *_build_signal_sinks(workspace)],
        run=run,
        windows=workspace.settings.windows,
        lateness=workspace.settings.lateness,
        formula=workspace.settings.formula,
        wait=workspace.finish,
    )


def _wrap_sink_with_run_no(sink: Sink, run_no: int) -> Sink:
    return lambda batch, batch_id: sink(
        batch.withColumn("run_no", F.lit(run_no)), batch_id
    )


def _write_stream_to_table(
    workspace: Workspace, name: str, stream: DataFrame
) -> DataFrame:
    table = AppendTable(workspace.spark, workspace.output(name), stream.schema)
    workspace.finish(start_fan_out(stream, [table.append], workspace.stream_run(name)))
    return table.read()


def _read_scored_news_stream(workspace: Workspace, name: str) -> DataFrame:
    return workspace.news_stream(
        workspace.message_stream("news"), workspace.stream_run(name)
    )


def stream_market_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the main job, which computes final signals from quote and news messages.

    Signals are written to the history table, the signal topic and the console. A window is final
    once event time in both feeds has passed the window end by the allowed lateness.
    """
    workspace = Workspace(spark, data_dir, settings)
    history = signals.open_history_table(
        spark, workspace.computed_history("signal_history")
    )
    _run_signal_job(
        workspace, _subscribe(workspace), signals.make_history_sink(history)
    )
    return history.read().select(SIGNAL_SCHEMA.names)


def live_broker_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the signal service continuously against a Kafka broker, starting at the latest offsets."""
    if not settings.broker:
        raise ValueError("live_broker_signals needs the broker setting")
    return stream_signal_service(spark, data_dir, replace(settings, live=True))


def stream_live_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish provisional signals and revise them while their window is open.

    Return the latest published revision of each window.
    """
    workspace = Workspace(spark, data_dir, settings)
    run = workspace.stream_run("live_signals")
    feeds = _decode_feeds(workspace, _subscribe(workspace), run)
    totals = signals.compute_provisional_totals(
        *feeds, settings.windows, settings.lateness
    )
    revisions = totals_to_signals(totals, settings.formula)
    workspace.finish(
        start_fan_out(revisions, _build_signal_sinks(workspace), run, "update")
    )
    return _read_latest_revisions(workspace)


def stream_signal_service(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish every revision of the open windows and append the final signals, in one job.

    Return both outputs, distinguished by the `sink` column: "topic" for each window's latest
    revision and "history" for the final signals. Each final signal equals its latest revision.
    """
    workspace = Workspace(spark, data_dir, settings)
    history = signals.open_history_table(
        spark, workspace.computed_history("signal_history")
    )
    run = workspace.stream_run("signal_service")
    query = service.start_signal_service(
        *_decode_feeds(workspace, _subscribe(workspace), run),
        revision_sinks=_build_signal_sinks(workspace),
        final_sinks=[signals.make_history_sink(history)],
        run=run,
        windows=settings.windows,
        lateness=settings.lateness,
        formula=settings.formula,
    )
    workspace.finish(query)
    latest_revisions = _read_latest_revisions(workspace).select(
        F.lit("topic").alias("sink"), *SIGNAL_SCHEMA.names
    )
    return latest_revisions.union(
        history.read().select(F.lit("history"), *SIGNAL_SCHEMA.names)
    )


def resume_market_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate a restart: stop the main job halfway through the stored messages, then resume it.

    The history must match that of an uninterrupted run. `run_no` identifies which run wrote a row.
    """
    source_workspace = Workspace(spark, data_dir, settings)
    workspace = source_workspace.rehearsal("restart_rehearsal")
    feed_messages = [source_workspace.messages(kind) for kind in _FEEDS]
    median_timestamp = replay.compute_median_timestamp(decode_events(feed_messages[0]))
    batches_by_run = zip(
        *[
            replay.split_at_timestamp(messages, median_timestamp)
            for messages in feed_messages
        ],
        strict=True,
    )
    input_tables = [
        AppendTable(spark, workspace.output(f"{kind}_inbox"), MESSAGE_SCHEMA)
        for kind in _FEEDS
    ]
    schema = record(SIGNAL_SCHEMA, run_no=INT)
    history = signals.open_history_table(
        spark, workspace.computed_history("signal_history"), schema
    )
    for run_no, batches in enumerate(batches_by_run, start=1):
        for input_table, messages in zip(input_tables, batches, strict=True):
            input_table.append(messages, f"half-{run_no}")
        history_sink = _wrap_sink_with_run_no(
            signals.make_history_sink(history), run_no
        )
        _run_signal_job(
            workspace,
            [input_table.subscribe() for input_table in input_tables],
            history_sink,
        )
    return history.read().select(schema.names)


def stream_late_drops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the late data the main job would drop reading the stored topics one `trigger` at a time.

    Return each closed window that produced a signal or dropped a record, with the signal computed
    from its on-time records and the number of records accepted and dropped per feed.
    """
    workspace = Workspace(spark, data_dir, settings)
    return lateness.build_late_data_report(
        workspace.quote_feed(workspace.messages("quote"), "appended_at"),
        workspace.news_feed(workspace.messages("news"), "appended_at"),
        settings.trigger,
        settings.windows,
        settings.lateness,
        settings.formula,
    )


def stream_ingest_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish a quote for each incoming bar poll, and republish it if its bar is superseded.

    Polls may arrive out of order and arbitrarily late. Return each poll's latest published quote.
    """
    workspace = Workspace(spark, data_dir, settings)
    topic = workspace.target_topic("quote")

    def publish_batch(bars: DataFrame, batch_id: str) -> None:
        # Reload previous closes for every batch, since each trading session adds new ones.
        make_topic_sink(topic, QUOTE_SCHEMA)(
            quotes.bars_to_quotes(bars, workspace.table("previous_closes")), batch_id
        )

    bars = workspace.watched(workspace.table_stream("price_bars"))
    workspace.finish(
        ingest.start_bar_updates(
            bars, [publish_batch], workspace.stream_run("ingest_quotes")
        )
    )
    return last_per_key(
        decode_quotes(workspace.published("quote")), EVENT_SCHEMA.names, ["seq"]
    ).drop("seq")


def stream_dedup_news(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate and publish articles from incoming polls, preserving state across restarts.

    An article is republished only if it was absent from the polls for longer than `article_memory`.
    """
    workspace = Workspace(spark, data_dir, settings)
    schema = record(record(SEQUENCE_SCHEMA, pos=INT), NEWS_SCHEMA)
    published_news = AppendTable(spark, workspace.output("published_news"), schema)
    sinks = [
        make_topic_sink(
            workspace.target_topic("news"), NEWS_SCHEMA, identity=["seq", "pos"]
        ),
        published_news.append,
    ]
    polls = workspace.watched(workspace.text_stream("news_polls"))
    run = workspace.stream_run("dedup_news")
    retention_args = settings.article_memory, settings.poll_delay
    workspace.finish(
        fresh_news.start_news_deduplication(polls, sinks, run, *retention_args)
    )
    return published_news.read()


def stream_archive_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Archive the quote topic to a date-partitioned table, dropping duplicates caused by retries."""
    workspace = Workspace(spark, data_dir, settings)
    archive = ingest.quote_archive(spark, workspace.output("quote_archive"))
    messages = workspace.message_stream("quote")
    run = workspace.stream_run("archive_quotes")
    workspace.finish(
        ingest.start_quote_archive(
            messages, archive, workspace.output("quote_quarantine"), run
        )
    )
    return archive.read()


def stream_window_sentiment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store each window's mean sentiment once the news watermark closes the window."""
    workspace = Workspace(spark, data_dir, settings)
    watermarked = signals.apply_watermark(
        _read_scored_news_stream(workspace, "window_sentiment"), settings.lateness
    )
    return _write_stream_to_table(
        workspace,
        "window_sentiment",
        windows.window_sentiment(watermarked, settings.windows),
    )


def stream_window_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store each window's last close and mean momentum once the quote watermark closes the window."""
    workspace = Workspace(spark, data_dir, settings)
    feed = workspace.quote_feed(workspace.message_stream("quote"))
    watermarked = signals.apply_watermark(feed, settings.lateness)
    return _write_stream_to_table(
        workspace, "window_quotes", windows.window_quotes(watermarked, settings.windows)
    )


def stream_news_bursts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store each ticker's completed news bursts with their bullish and bearish headline counts."""
    workspace = Workspace(spark, data_dir, settings)
    bursts = news_impact.detect_news_bursts(
        _read_scored_news_stream(workspace, "news_bursts"), lateness=settings.lateness
    )
    return _write_stream_to_table(workspace, "news_bursts", bursts)


def stream_priced_news(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store each scored headline with the price and momentum as of its timestamp."""
    workspace = Workspace(spark, data_dir, settings)
    table = priced_news.open_priced_news_table(spark, workspace.output("priced_news"))
    run = workspace.stream_run("priced_news")
    feeds = _decode_feeds(workspace, _subscribe(workspace), run)
    workspace.finish(priced_news.start_priced_news(*feeds, table, run))
    return priced_news.read_latest_headlines(table)


def stream_dashboard_buffer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally update the dashboard's buffer, cards, trends and feed from new messages.

    In live mode, `refresh` sets the trigger interval. Return the buffer.
    """
    workspace = Workspace(spark, data_dir, replace(settings, trigger=settings.refresh))
    dashboard_store = serving.DashboardStore(
        spark, settings.dashboard_dir or workspace.output("dashboard")
    )
    topic = workspace.source_topic("signal")
    run = workspace.stream_run("dashboard")
    messages = topic.subscribe(settings.batch_limit)
    workspace.finish(
        dashboard_store.follow(messages, settings.buffer_size, topic.arrival(), run)
    )
    return dashboard_store.buffer.read().drop("appended_at")


def stream_latest_signal(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain a serving table of the latest signal per ticker from the signal topic."""
    workspace = Workspace(spark, data_dir, settings)
    table = SnapshotTable(
        spark,
        workspace.output("latest_signals"),
        record(SEQUENCE_SCHEMA, SIGNAL_SCHEMA),
    )
    signal_stream = decode_signals(workspace.message_stream("signal"))
    workspace.finish(
        serving.start_latest_signals(
            signal_stream, table, workspace.stream_run("latest_signal")
        )
    )
    return table.read()


def stream_signal_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store an alert whenever the label of a ticker's latest signal changes."""
    workspace = Workspace(spark, data_dir, settings)
    alerts = AppendTable(spark, workspace.output("signal_alerts"), serving.ALERT_SCHEMA)
    signal_stream = decode_signals(workspace.message_stream("signal"), "signal")
    workspace.finish(
        serving.start_alerts(
            signal_stream, [alerts.append], workspace.stream_run("signal_alerts")
        )
    )
    return alerts.read()


def stream_signal_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append every parseable signal message to a history table partitioned by window date."""
    workspace = Workspace(spark, data_dir, settings)
    path = workspace.history_path("published_signals")
    history = signals.open_history_table(
        spark, path, record(SEQUENCE_SCHEMA, SIGNAL_SCHEMA)
    )
    signal_stream = decode_signals(workspace.message_stream("signal"))
    run = workspace.stream_run("signal_history")
    workspace.finish(
        start_fan_out(signal_stream, [signals.make_history_sink(history)], run)
    )
    return history.read()


def capture_topics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store a byte-for-byte copy of all three topics for audit and replay after retention expires."""
    workspace = Workspace(spark, data_dir, settings)
    batch_limit = settings.batch_limit
    messages = union_topics(
        lambda kind: workspace.source_topic(kind).subscribe(batch_limit), TOPIC_LABELS
    )
    return _write_stream_to_table(workspace, "captured_messages", messages)
