"""Tests for streaming jobs under restarts, crashes, late data and idle feeds.

All messages, including the malformed ones, are synthetic, and all crashes are simulated.
"""

import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    at,
    make_df,
    make_message,
    news,
    quote,
    read_rows,
    write_table,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    collect_sorted_rows,
)
from tests.job_statements import SQL_BY_JOB
from tickertone.operators.messages import decode
from tickertone.operators.signals import totals_to_signals
from tickertone.plans import dashboard, streams
from tickertone.plans.workspace import Workspace
from tickertone.schemas import (
    MESSAGE_SCHEMA,
    NEWS_SCHEMA,
    QUOTE_SCHEMA,
    SIGNAL_SCHEMA,
    TEXT,
    record,
)
from tickertone.settings import Settings
from tickertone.sources.stores import AppendTable, SnapshotTable, read_stored
from tickertone.sources.topics import FolderTopic
from tickertone.streaming.runner import (
    ROCKSDB_STATE_STORE_PROVIDER,
    StreamRun,
    console_sink,
    start_fan_out,
)
from tickertone.streaming.signals import FeedProgressTracker, compute_final_totals


@pytest.fixture
def settings(tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    return Settings(output_dir=str(tmp_path / "out"), quiet=True)


@pytest.fixture
def send(empty_dir):
    """Return a function that appends messages with increasing `seq` to an input topic."""
    seq_counter = iter(range(10**6))

    def append_messages(feed, *payloads):
        write_table(
            empty_dir,
            f"{feed}_messages",
            [make_message(next(seq_counter), p) for p in payloads],
        )

    return append_messages


def published(spark, settings, feed, schema):
    return decode(
        FolderTopic(spark, f"{settings.output_dir}/{feed}_topic").read(), schema
    )


def crash(*args, **kwargs):
    raise RuntimeError("made-up crash")


def signal(ticker, start_time, label):
    return {"ticker": ticker, "window_start": at(start_time), "signal": label}


@contextmanager
def running_live(spark, job, data_dir, settings, queries=1):
    """Run `job` in live mode, yielding a function that awaits all input and the job's future."""
    live_settings = replace(settings, live=True, trigger=timedelta(seconds=0.2))

    def process_available():
        for query in spark.streams.active * queries:
            query.processAllAvailable()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, data_dir, live_settings)
        while len(spark.streams.active) < queries and not future.done():
            time.sleep(0.1)
        try:
            yield process_available, future
        finally:
            for query in spark.streams.active[:1]:
                query.stop()


def test_windows_are_final_once_both_feed_watermarks_pass(
    spark, empty_dir, settings, send
):
    def run_and_collect_closes():
        history_df = streams.stream_market_signals(spark, empty_dir, settings)
        return collect_sorted_rows(history_df.select("window_end", "last_close"))

    send("quote", quote("A", "10:02:30", close=1), quote("Y", "10:30"))
    send("news", news("A", "10:00:30"), "undecodable", news("Z", "10:05"))
    assert run_and_collect_closes() == [(at("10:03"), 1)]

    send("quote", quote("A", "10:02:40", close=2))
    send("news", news("Z", "10:30"))
    expected = [(at("10:03"), 1), (at("10:04"), 2), (at("10:05"), 2)]
    assert run_and_collect_closes() == expected
    assert run_and_collect_closes() == expected


def test_killed_job_recovers_leading_feed_progress(
    spark, empty_dir, settings, send, monkeypatch
):
    original_save = FeedProgressTracker.save
    progress_saved = Event()

    def save_if_active(tracker, query):
        if query.isActive:
            original_save(tracker, query)
            progress_saved.set()

    monkeypatch.setattr(FeedProgressTracker, "save", save_if_active)
    send("quote", quote("A", "10:02:30"), quote("Y", "10:30"))
    send("news", news("A", "10:00:30"))
    with running_live(spark, streams.stream_market_signals, empty_dir, settings) as (
        process_available,
        _,
    ):
        assert progress_saved.wait(120)
        process_available()

    send("news", news("Z", "10:30"))
    history_df = streams.stream_market_signals(spark, empty_dir, settings)
    assert collect_sorted_rows(history_df.select("window_end")) == [
        (at(f"10:0{n}"),) for n in (3, 4, 5)
    ]


def test_output_is_exactly_once_after_crash_between_sinks(
    spark, awkward_dir, settings, monkeypatch, capfd
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(FolderTopic, "publish", crash)
        streams.stream_market_signals(spark, awkward_dir, settings)
    history_df = streams.stream_market_signals(
        spark, awkward_dir, replace(settings, quiet=False)
    )
    assert_matches_sql(
        history_df, SQL_BY_JOB[streams.stream_market_signals], awkward_dir
    )
    assert_same_rows(
        published(spark, settings, "signal", SIGNAL_SCHEMA).drop("seq"), history_df
    )
    assert "avg_momentum_pct" in capfd.readouterr().out


def test_open_windows_are_updated_while_one_feed_is_idle(
    spark, empty_dir, settings, send
):
    send("quote", quote("A", "10:04:30"))
    send("news", news("A", "10:00:30", "shares rally"))
    streams.stream_live_signals(spark, empty_dir, settings)
    send("news", news("A", "10:00:40", "product recall"))
    latest_df = streams.stream_live_signals(spark, empty_dir, settings)

    revisions = collect_records(
        published(spark, settings, "signal", SIGNAL_SCHEMA).orderBy("seq")
    )
    assert [row["signal"] for row in revisions] == ["Bullish", "Mixed / Neutral"]
    assert collect_sorted_rows(latest_df.select("window_start", "avg_sentiment")) == [
        (at("10:00"), 0)
    ]


def test_resume_market_signals_is_idempotent(spark, awkward_dir, settings):
    streams.resume_market_signals(spark, awkward_dir, settings)
    rerun_df = streams.resume_market_signals(spark, awkward_dir, settings)
    assert_matches_sql(rerun_df, SQL_BY_JOB[streams.resume_market_signals], awkward_dir)
    assert os.listdir(settings.output_dir) == ["restart_rehearsal"]


def test_replay_drops_late_record_only_from_closed_windows(spark, empty_dir, settings):
    batches = [
        (
            [quote("A", "10:00:10", close=1), quote("Y", "10:05")],
            [news("A", "10:00:20"), news("Z", "10:05")],
        ),
        (
            [quote("A", "10:00:40", close=2), quote("Y", "10:08")],
            [news("B", "09:56"), news("Z", "10:08")],
        ),
    ]
    for batch_index, batch in enumerate(batches):
        for feed, payloads in zip(("quote", "news"), batch, strict=True):
            metadata = {"appended_at": at("11:00") + timedelta(minutes=batch_index)}
            rows = [
                make_message(10 * batch_index + n, payload) | metadata
                for n, payload in enumerate(payloads)
            ]
            write_table(empty_dir, f"{feed}_messages", rows)

    report_df = streams.stream_late_drops(spark, empty_dir, settings)
    columns = (
        "ticker window_end last_close quote_count dropped_quotes dropped_news".split()
    )
    assert_same_rows(
        report_df.select(*columns),
        [("A", at(end), 1.0, 1, 1, 0) for end in ("10:01", "10:02", "10:03")]
        + [("A", at(end), 2.0, 2, 0, 0) for end in ("10:04", "10:05")]
        + [
            ("B", at(end), None, 0, 0, 1)
            for end in ("09:57", "09:58", "09:59", "10:00", "10:01")
        ],
    )


def test_single_batch_replay_drops_no_records(spark, awkward_dir, settings):
    single_batch_settings = replace(settings, trigger=timedelta(days=100_000))
    report_df = streams.stream_late_drops(spark, awkward_dir, single_batch_settings)
    assert report_df.filter("dropped_news + dropped_quotes <> 0").isEmpty()
    expected_sql = SQL_BY_JOB[streams.stream_market_signals]
    assert_matches_sql(report_df.select(SIGNAL_SCHEMA.names), expected_sql, awkward_dir)


def test_late_drop_report_matches_streaming_query(spark, empty_dir, settings):
    rng = random.Random(0)
    workspace = Workspace(spark, empty_dir, settings)
    source_table = AppendTable(
        spark, workspace.output("inbox"), record(MESSAGE_SCHEMA, feed=TEXT)
    )
    stream_df = source_table.subscribe()
    quotes_df, news_df = (
        stream_df.filter(F.col("feed") == feed) for feed in ("quote", "news")
    )
    totals_df = compute_final_totals(
        workspace.quote_feed(quotes_df), workspace.news_feed(news_df)
    )
    sink_table = AppendTable(spark, workspace.output("final"), SIGNAL_SCHEMA)
    stream_config = StreamRun(workspace.output("checkpoint"), timedelta(0))
    query = start_fan_out(
        totals_to_signals(totals_df, settings.formula),
        [sink_table.append],
        stream_config,
    )
    try:
        for minute in range(10, 22, 3):
            batch = []
            for seq in range(100 * minute, 100 * minute + 30):
                feed, event_time = (
                    rng.choice(["quote", "news"]),
                    f"10:{minute - rng.randrange(9):02d}",
                )
                payload = quote("A", event_time, seq, seq % 7) | news(
                    rng.choice("ABC"), event_time
                )
                metadata = {
                    "feed": feed,
                    "appended_at": at(f"10:{minute}:{seq % 60:02d}"),
                }
                batch.append(make_message(seq, payload) | metadata)
            for feed in ("quote", "news"):
                feed_rows = [row for row in batch if row["feed"] == feed]
                write_table(empty_dir, f"{feed}_messages", feed_rows)
            source_table.append(
                make_df(spark, source_table.schema, batch).coalesce(1), str(minute)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    report_df = streams.stream_late_drops(spark, empty_dir, settings)
    assert not report_df.filter("dropped_news > 0 and signal is not null").isEmpty()
    assert_same_rows(
        report_df.dropna(subset="signal").select(SIGNAL_SCHEMA.names), sink_table.read()
    )


def test_poll_is_republished_only_for_newer_bar(spark, empty_dir, settings):
    def make_bar(seq, bar_time, close):
        return (
            seq,
            "A",
            at("10:05"),
            at(bar_time),
            at("10:05").date(),
            1.0,
            9.0,
            1.0,
            close,
            7.9,
        )

    write_table(empty_dir, "watchlist", [("A",)])
    write_table(
        empty_dir, "previous_closes", [(1, "A", at("09:00").date(), at("09:00"), 2.0)]
    )
    newer_bar = make_bar(2, "10:04", 3.0)
    for bars in (
        [make_bar(1, "10:03", 2.0)],
        [newer_bar],
        [newer_bar, make_bar(3, "10:02", 4.0)],
    ):
        write_table(empty_dir, "price_bars", bars)
        latest_df = streams.stream_ingest_quotes(spark, empty_dir, settings)
    published_rows = collect_records(
        published(spark, settings, "quote", QUOTE_SCHEMA).orderBy("seq")
    )
    assert [row["close"] for row in published_rows] == [2, 3]
    assert collect_sorted_rows(latest_df.select("close", "volume", "momentum_pct")) == [
        (3, 7, 50)
    ]


def test_quote_ingestion_handles_out_of_order_sessions(
    spark, awkward_dir, empty_dir, settings
):
    for table in ("watchlist", "previous_closes"):
        write_table(empty_dir, table, read_rows(awkward_dir, table))
    latest_bars = read_rows(awkward_dir, "price_bars")
    week_old_bars = [
        bar | {"polled_at": bar["polled_at"] - timedelta(days=7)} for bar in latest_bars
    ]
    for batch in (latest_bars, week_old_bars[::2], week_old_bars[1::2]):
        write_table(empty_dir, "price_bars", batch)
        quotes_df = streams.stream_ingest_quotes(spark, empty_dir, settings)
    assert_matches_sql(quotes_df, SQL_BY_JOB[streams.stream_ingest_quotes], empty_dir)


def test_reads_file_with_old_modification_time(spark, empty_dir, settings, send):
    send("quote", quote("A", "10:00"))
    streams.stream_archive_quotes(spark, empty_dir, settings)
    send("quote", quote("A", "10:01"))
    os.utime(max((empty_dir / "quote_messages.parquet").iterdir()), (1e9, 1e9))
    assert streams.stream_archive_quotes(spark, empty_dir, settings).count() == 2


def test_batch_limit_defers_files_without_data_loss(spark, empty_dir, settings, send):
    for minute in range(3):
        send("signal", signal("A", f"10:0{minute}", "Bullish"))
    history_df = streams.stream_signal_history(
        spark, empty_dir, replace(settings, batch_limit=1)
    )
    assert history_df.count() == len(history_df.inputFiles()) == 3


def test_quote_ingestion_reads_bars_partitioned_by_session_date(
    spark, awkward_dir, tmp_path, settings
):
    bars_df = spark.read.parquet(f"{awkward_dir}/price_bars.parquet")
    bars_df.write.partitionBy("session_date").parquet(f"{tmp_path}/bars")
    partitioned_settings = replace(settings, tables=(f"price_bars={tmp_path}/bars",))
    quotes_df = streams.stream_ingest_quotes(spark, awkward_dir, partitioned_settings)
    assert_matches_sql(quotes_df, SQL_BY_JOB[streams.stream_ingest_quotes], awkward_dir)


@pytest.fixture
def poll(empty_dir):
    """Return a function that writes a news poll listing `article_ids` for a watchlist ticker."""
    write_table(empty_dir, "watchlist", [("A",)])

    def write_poll(seq, polled_at, article_ids):
        articles_json = json.dumps(
            [{"id": article_id, "title": article_id} for article_id in article_ids]
        )
        write_table(empty_dir, "news_polls", [(seq, "A", polled_at, articles_json)])

    return write_poll


def test_dedup_state_persists_across_restarts_until_expiry(
    spark, empty_dir, settings, poll, monkeypatch
):
    poll(1, at("10:00", 10), ["kept", "back", "gone"])
    streams.stream_dedup_news(spark, empty_dir, settings)
    poll(2, at("10:00", 11), ["kept"])
    poll(3, at("10:00:01", 11), ["back"])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(AppendTable, "append", crash)
        streams.stream_dedup_news(spark, empty_dir, settings)
    poll(4, at("09:00", 12), ["kept"])
    result_df = streams.stream_dedup_news(spark, empty_dir, settings)

    expected = [(1, "back"), (1, "gone"), (1, "kept"), (3, "back")]
    assert collect_sorted_rows(result_df.select("seq", "headline")) == expected
    assert_same_rows(
        published(spark, settings, "news", NEWS_SCHEMA).drop("seq"),
        result_df.select(NEWS_SCHEMA.names),
    )


def test_future_dated_poll_causes_no_duplicates_and_updates_only_its_state_keys(
    spark, empty_dir, settings, poll
):
    polls = [(at("10:00"), "abcdefgh"), (at("10:01", 22), "x"), (at("10:02"), "aby")]
    for seq, (polled_at, article_ids) in enumerate(polls):
        poll(seq, polled_at, article_ids)
        result_df = streams.stream_dedup_news(spark, empty_dir, settings)
    assert collect_sorted_rows(result_df.select("headline")) == list(zip("abcdefghxy"))
    state_reader = spark.read.format("statestore").options(
        readChangeFeed=True, changeStartBatchId=0
    )
    changes_df = state_reader.load(f"{settings.output_dir}/checkpoints/dedup_news")
    change_counts_df = changes_df.groupBy("batch_id").agg(F.count("key"))
    assert collect_sorted_rows(change_counts_df) == [(0, 8), (1, 1), (2, 3)]


def test_expired_articles_are_evicted_from_state(spark, empty_dir, settings, poll):
    short_ttl_settings = replace(
        settings, article_memory=timedelta(milliseconds=1), poll_delay=timedelta(0)
    )
    for seq, article_ids in enumerate(["abc", "d"]):
        poll(seq, at("10:00"), article_ids)
        streams.stream_dedup_news(spark, empty_dir, short_ttl_settings)
    state_df = spark.read.format("statestore").load(
        f"{settings.output_dir}/checkpoints/dedup_news"
    )
    assert state_df.count() == 1


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_archive_quotes, "quote_messages"),
        (streams.stream_latest_signal, "signal_messages"),
        (streams.stream_dashboard_buffer, "signal_messages"),
    ],
    ids=["archive", "latest signal", "dashboard buffer"],
)
def test_split_and_replayed_messages_produce_same_table(
    spark, awkward_dir, empty_dir, settings, job, table
):
    rows = read_rows(awkward_dir, table)
    for batch in (rows[200:], rows[:300]):
        write_table(empty_dir, table, batch)
        result_df = job(spark, empty_dir, settings)
    assert_matches_sql(result_df, SQL_BY_JOB[job], awkward_dir)


def test_archive_quarantines_invalid_messages(spark, empty_dir, settings, send):
    send("quote", quote("A", "10:00"), "cut of", {"ticker": "A"})
    assert streams.stream_archive_quotes(spark, empty_dir, settings).count() == 1
    quarantine_df = spark.read.parquet(f"{settings.output_dir}/quote_quarantine")
    assert collect_sorted_rows(
        quarantine_df.select("reason", F.col("value").cast("string"))
    ) == [
        ("malformed", "cut of"),
        ("no_time", '{"ticker": "A"}'),
    ]


def test_alerts_persist_latest_signal_and_ignore_stale_revisions(
    spark, empty_dir, settings, send
):
    send("signal", signal("A", "10:01", "Bullish"), signal("A", "10:00", "Bearish"))
    assert streams.stream_signal_alerts(spark, empty_dir, settings).isEmpty()
    send(
        "signal",
        signal("A", "10:00", "Bearish"),
        signal("A", "10:01", "Strong Bullish"),
    )
    send("signal", signal("B", "10:01", "Bearish"), signal("A", "10:02", None))
    alerts_df = streams.stream_signal_alerts(spark, empty_dir, settings)
    assert collect_sorted_rows(alerts_df) == [
        (3, "A", at("10:01"), "Bullish", "Strong Bullish")
    ]


def test_news_burst_continues_across_restart(spark, empty_dir, settings, send):
    send("news", news("A", "10:00"), news("A", "10:02", "fraud"), news("B", "10:01"))
    assert streams.stream_news_bursts(spark, empty_dir, settings).isEmpty()
    send(
        "news", news("A", "10:04", "meeting"), news("A", "10:06:01"), news("Z", "10:08")
    )
    bursts_df = streams.stream_news_bursts(spark, empty_dir, settings)
    assert collect_sorted_rows(bursts_df) == [("A", at("10:00"), at("10:04"), 3, 1, 1)]


def test_news_burst_closes_with_microsecond_precision(spark, empty_dir, settings, send):
    send(
        "news", *[news("A", "10:02:00.000500")] * 3, *[news("B", "10:02:00.000501")] * 3
    )
    send("news", news("Z", "10:06:00.000500"))
    bursts_df = streams.stream_news_bursts(spark, empty_dir, settings)
    assert collect_sorted_rows(bursts_df.select("ticker")) == [("A",)]


def test_headline_is_written_immediately_and_repriced_by_later_batch(
    spark, empty_dir, settings, send
):
    def run_and_collect_prices():
        priced_df = streams.stream_priced_news(spark, empty_dir, settings)
        return collect_sorted_rows(priced_df.select("ticker", "close"))

    send("news", news("A", "10:05"))
    send("quote", quote("B", "10:00", close=7))
    assert run_and_collect_prices() == [("A", None)]
    send("quote", quote("A", "10:05", close=5), quote("A", "10:05:01", close=6))
    send("news", news("B", "10:05"))
    assert run_and_collect_prices() == [("A", 5), ("B", 7)]


def test_headlines_and_quotes_join_when_hours_late(spark, empty_dir, settings, send):
    send("quote", quote("A", "09:58", close=5), quote("Y", "13:30"))
    send("news", news("B", "10:01"), news("Z", "13:30"))
    streams.stream_priced_news(spark, empty_dir, settings)
    send("quote", quote("B", "09:59", close=7))
    send("news", news("A", "10:02"))
    priced_df = streams.stream_priced_news(spark, empty_dir, settings)
    assert collect_sorted_rows(priced_df.select("ticker", "close")) == [
        ("A", 5),
        ("B", 7),
        ("Z", None),
    ]


def test_open_windows_resume_from_rocksdb(spark, empty_dir, settings, send, configure):
    configure(
        "spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE_PROVIDER
    )
    send("news", news("A", "10:00"))
    assert streams.stream_window_sentiment(spark, empty_dir, settings).isEmpty()
    send("news", news("A", "10:00:30", None), news("Z", "10:03"))
    closed_windows_df = streams.stream_window_sentiment(spark, empty_dir, settings)
    assert_same_rows(closed_windows_df, [("A", at("09:56"), at("10:01"), 2, 0.2294)])


@pytest.mark.parametrize(
    ("terms", "queries"), [(1000, 1), (1, 2)], ids=["inline", "joined"]
)
def test_live_job_processes_new_messages_until_stopped(
    spark, empty_dir, settings, send, terms, queries
):
    job = streams.stream_market_signals
    job_settings = replace(settings, max_inline_terms=terms)
    with running_live(spark, job, empty_dir, job_settings, queries) as (
        process_available,
        future,
    ):
        send("quote", quote("A", "10:04"), quote("Y", "10:30"))
        send("news", news("A", "10:00"), news("Z", "10:30"))
        process_available()
    assert collect_sorted_rows(future.result().select("window_start", "signal")) == [
        (at("10:00"), "Bullish")
    ]
    assert not spark.streams.active


def test_closed_window_drops_late_record_in_next_micro_batch(
    spark, empty_dir, settings, send, configure
):
    configure("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    send("quote", quote("A", "10:02:30", close=1), quote("Y", "10:30"))
    send("news", news("A", "10:00:30"), news("Z", "10:30"))
    job = streams.stream_market_signals
    with running_live(spark, job, empty_dir, settings) as (process_available, future):
        process_available()
        send("quote", quote("A", "10:02:40", close=2))
        process_available()
    assert collect_sorted_rows(future.result().select("last_close")) == [(1,)] * 3


def test_signal_service_updates_open_windows_and_writes_final_windows_once(
    spark, empty_dir, settings, send, monkeypatch
):
    def run_and_collect_closes():
        result_df = streams.stream_signal_service(spark, empty_dir, settings)
        return collect_sorted_rows(result_df.select("sink", "last_close"))

    send("news", news("A", "10:00:30"))
    send("quote", quote("A", "10:04:10", close=1), quote("Y", "10:30"))
    assert run_and_collect_closes() == [("topic", 1)]
    send("quote", quote("A", "10:04:20", close=2))
    assert run_and_collect_closes() == [("topic", 2)]

    send("quote", quote("A", "10:04:30", close=1))
    send("news", news("Z", "10:07"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(SnapshotTable, "replace", crash)
        run_and_collect_closes()
    assert run_and_collect_closes() == [("history", 1), ("topic", 1)]
    send("quote", quote("A", "10:04:40", close=9))
    assert run_and_collect_closes() == [("history", 1), ("topic", 1)]
    revisions = collect_records(
        published(spark, settings, "signal", SIGNAL_SCHEMA).orderBy("seq")
    )
    assert [row["last_close"] for row in revisions] == [1, 2, 1]


def test_dashboard_is_served_from_persisted_buffer_only(
    spark, awkward_dir, empty_dir, settings, tmp_path
):
    small_buffer_settings = replace(settings, buffer_size=20)
    persisted_settings = replace(
        small_buffer_settings, dashboard_dir=f"{tmp_path}/dashboard"
    )
    rows = read_rows(awkward_dir, "signal_messages")
    for batch in (rows[::2] * 5, rows):
        write_table(empty_dir, "signal_messages", batch)
        buffer_df = streams.stream_dashboard_buffer(
            spark, empty_dir, persisted_settings
        )
    assert_same_rows(
        buffer_df, dashboard.recent_signals(spark, awkward_dir, small_buffer_settings)
    )
    for view_name in ("cards", "trends", "feed"):
        job = getattr(dashboard, f"dashboard_{view_name}")
        expected_df = job(spark, awkward_dir, small_buffer_settings)
        assert_same_rows(job(spark, "no such folder", persisted_settings), expected_df)
        stored_df = read_stored(
            spark, f"{persisted_settings.dashboard_dir}/{view_name}", expected_df.schema
        )
        assert_same_rows(stored_df, expected_df)


def test_console_sink_prints_all_rows_without_truncation(spark, capsys):
    df = spark.range(50).select(
        "id", F.lit("x" * 100).alias("long"), F.lit(None).alias("none")
    )
    console_sink(df, "first")
    lines = capsys.readouterr().out.splitlines()
    assert lines[1:] == [
        "id | long | none",
        *[f"{n} | {'x' * 100} | NULL" for n in range(50)],
    ]


def test_streams_leave_session_config_unchanged(spark, empty_dir, settings):
    original_conf = spark.conf.getAll
    streams.stream_window_quotes(spark, empty_dir, settings)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
