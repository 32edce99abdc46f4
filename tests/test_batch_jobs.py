"""Tests for batch job side outputs and idempotency."""

import logging
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import at, write_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.job_statements import SQL_BY_JOB
from tickertone.operators.messages import decode
from tickertone.plans import (
    history,
    ingest,
    ingest_sql,
    messages,
    news,
    quality,
    signals,
)
from tickertone.plans.quality_sql import QUOTE_RULE_VIOLATIONS
from tickertone.schemas import (
    SEQUENCE_SCHEMA,
    MESSAGE_SCHEMA,
    NEWS_SCHEMA,
    QUOTE_SCHEMA,
    SIGNAL_SCHEMA,
    TEXT,
    TIME,
    record,
)
from tickertone.settings import Settings
from tickertone.sources.stores import read_stored
from tickertone.sources.topics import FolderTopic


def published(spark, topic_dir, schema):
    return decode(FolderTopic(spark, str(topic_dir)).read(), schema).drop("seq")


@pytest.mark.parametrize(
    "job",
    [
        signals.market_signals,
        history.compact_signal_history,
        history.backfill_signal_history,
        ingest.merge_news_sources,
        ingest.upsert_bar_history,
        news.daily_ticker_summary,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, Settings(output_dir=str(tmp_path)))
    rerun_result = job(spark, awkward_dir, Settings(output_dir=str(tmp_path), loads=1))
    assert_matches_sql(rerun_result, SQL_BY_JOB[job], awkward_dir)


def test_next_day_load_preserves_previous_evening_signals(spark, tmp_path):
    settings = Settings(history_dir=str(tmp_path / "history"))
    for timestamp in (at("20:00", 11), at("00:01", 12)):
        day_dir = tmp_path / str(timestamp.day)
        event = {"seq": 1, "ticker": "A", "timestamp": timestamp}
        write_table(day_dir, "market_quotes", [event])
        write_table(day_dir, "market_news", [event])
        write_table(day_dir, "base_lexicon", [])
        stored = signals.market_signals(spark, day_dir, settings)
    assert stored.count() == 10


def test_rejects_history_with_different_window_settings(spark, awkward_dir, tmp_path):
    settings = Settings(output_dir=str(tmp_path))
    signals.market_signals(spark, awkward_dir, settings)
    with pytest.raises(ValueError, match="was written with windows"):
        signals.market_signals(
            spark, awkward_dir, replace(settings, slide=timedelta(minutes=5))
        )


def test_reverted_signal_is_republished(spark, empty_dir, tmp_path):
    settings = Settings(signal_topic=str(tmp_path / "topic"))
    for seq, label in enumerate(["Bullish", "Bearish", "Bullish", "Bullish"]):
        revision = {
            "seq": seq,
            "ticker": "A",
            "window_start": at("10:00"),
            "signal": label,
        }
        write_table(empty_dir, "signal_history", [revision])
        messages.publish_signal_history(spark, empty_dir, settings)
    published_signals = (
        messages.read_signals(spark, empty_dir, settings).orderBy("seq").collect()
    )
    assert [row["signal"] for row in published_signals] == [
        "Bullish",
        "Bearish",
        "Bullish",
    ]


def test_resent_archive_row_is_published_and_rerun_adds_nothing(
    spark, empty_dir, tmp_path
):
    counts = []
    for seqs in ([1], [2], []):
        rows = [(seq, "A", at("10:00")) for seq in seqs] + [
            (10 + seq, None, None) for seq in seqs
        ]
        write_table(empty_dir, "market_quotes", rows)
        published_messages = messages.publish_archives(
            spark, empty_dir, Settings(output_dir=str(tmp_path))
        )
        counts.append(published_messages.count())
    assert counts == [2, 4, 4]


def test_incremental_load_reads_only_messages_within_its_windows(spark, tmp_path):
    def run_load(timestamp):
        input_dir = tmp_path / timestamp.strftime("%d%H%M")
        write_table(
            input_dir,
            "price_bars",
            [(1, "A", timestamp, timestamp, timestamp.date(), *[1.0] * 5)],
        )
        write_table(
            input_dir, "news_polls", [(1, "A", timestamp, '[{"title": "rally"}]')]
        )
        for name in ("previous_closes", "base_lexicon"):
            write_table(input_dir, name, [])
        settings = Settings(output_dir=str(tmp_path / "out"), watchlist=("A",))
        return signals.polls_to_signals(spark, input_dir, settings)

    run_load(at("12:00", 10))
    # Corrupt the first day's message files so that any attempt to read them fails.
    for file in (corrupted_files := list(tmp_path.glob("out/*_topic/**/*.parquet"))):
        file.write_bytes(b"corrupted")
    assert len(corrupted_files) >= 3
    run_load(at("23:59", 11))
    assert run_load(at("00:01", 12)).count() == 5 + 7


def test_signal_history_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    settings = Settings(output_dir=str(tmp_path))
    first = history.upsert_signal_history(spark, awkward_dir, settings)
    second = history.upsert_signal_history(spark, awkward_dir, settings)
    assert_same_rows(second, first.replace("inserted", "replaced", "action"))


def test_full_pipeline_writes_no_duplicates_after_restart(
    spark, awkward_dir, tmp_path, caplog
):
    settings = Settings(output_dir=str(tmp_path))
    with caplog.at_level(logging.WARNING, "tickertone"):
        ingest.ingest_quotes(spark, awkward_dir, settings)
        signals.polls_to_signals(spark, awkward_dir, settings)
    stored = signals.polls_to_signals(spark, awkward_dir, settings)

    assert_matches_sql(stored, SQL_BY_JOB[signals.polls_to_signals], awkward_dir)
    assert_same_rows(published(spark, tmp_path / "signal_topic", SIGNAL_SCHEMA), stored)
    quotes = published(spark, tmp_path / "quote_topic", QUOTE_SCHEMA)
    assert_matches_sql(quotes, ingest_sql.POLLED_QUOTES, awkward_dir)
    articles_sql = (
        f"SELECT * EXCLUDE (seq, pos) FROM ({ingest_sql.FIRST_SEEN_ARTICLES})"
    )
    assert_matches_sql(
        published(spark, tmp_path / "news_topic", NEWS_SCHEMA),
        articles_sql,
        awkward_dir,
    )

    assert "polls without quote" in caplog.text and "unreadable polls" in caplog.text
    skipped_polls_sql = f"""
        SELECT ticker, polled_at FROM ({ingest_sql.WATCHED_BARS})
        EXCEPT SELECT ticker, timestamp FROM ({ingest_sql.POLLED_QUOTES})"""
    report = read_stored(
        spark, f"{tmp_path}/polls_without_quote", record(ticker=TEXT, polled_at=TIME)
    )
    assert_matches_sql(report, skipped_polls_sql, awkward_dir)
    unreadable_polls_sql = f"""
        SELECT seq FROM news_polls WHERE {ingest_sql.IS_WATCHED}
        AND NOT coalesce(json_valid(articles) AND articles LIKE '[%', false)"""
    report = read_stored(spark, f"{tmp_path}/unreadable_polls", SEQUENCE_SCHEMA)
    assert_matches_sql(report, unreadable_polls_sql, awkward_dir)


def test_watchlist_setting_overrides_table(spark, awkward_dir):
    quotes = ingest.ingest_quotes(
        spark, awkward_dir, Settings(watchlist=("CCC", " BBB"))
    )
    assert collect_sorted_rows(quotes.select("ticker").distinct()) == [
        (" BBB",),
        ("CCC",),
    ]


def test_every_quote_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    quality.validate_quotes(spark, awkward_dir, Settings(output_dir=str(tmp_path)))
    invalid_sql = f"SELECT DISTINCT seq FROM ({QUOTE_RULE_VIOLATIONS})"
    valid_sql = f"SELECT seq FROM market_quotes EXCEPT {invalid_sql}"
    for name, query in (("quarantine", invalid_sql), ("clean", valid_sql)):
        stored = read_stored(
            spark, f"{tmp_path}/checked_quotes/table={name}", SEQUENCE_SCHEMA
        )
        assert_matches_sql(stored, query, awkward_dir)


def test_rerun_without_violations_clears_quarantine(
    spark, awkward_dir, empty_dir, tmp_path
):
    settings = Settings(output_dir=str(tmp_path / "out"))
    assert not quality.validate_quotes(spark, awkward_dir, settings).isEmpty()
    assert quality.validate_quotes(spark, empty_dir, settings).isEmpty()


def test_quarantine_preserves_message_payload_and_position(
    spark, awkward_dir, tmp_path
):
    messages.quarantine_messages(spark, awkward_dir, Settings(output_dir=str(tmp_path)))
    stored = read_stored(
        spark, f"{tmp_path}/message_quarantine", record(MESSAGE_SCHEMA, topic=TEXT)
    )
    quarantined = collect_sorted_rows(
        stored.filter(F.col("topic") == "news").drop("topic")
    )
    assert quarantined and set(quarantined) < set(
        collect_sorted_rows(run_sql("FROM news_messages", awkward_dir))
    )
