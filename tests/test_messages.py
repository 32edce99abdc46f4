"""Tests for reading and writing messages and article lists. All corrupted input is synthetic."""

import json
import math
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df, make_message
from tests.compare import (
    assert_same_rows,
    collect_records,
    collect_sorted_rows,
    run_sql,
)
from tickertone.functions.json_text import parse_timestamp
from tickertone.operators.articles import deduplicate_articles, flatten_articles
from tickertone.operators.message_checks import find_offset_gaps, find_invalid_messages
from tickertone.operators.messages import decode, decode_signals
from tickertone.plans.common_sql import CURRENT_SIGNALS
from tickertone.plans.messages import (
    publish_archives,
    publish_signal_history,
    read_signals,
)
from tickertone.schemas import MESSAGE_SCHEMA, NEWS_SCHEMA, QUOTE_SCHEMA, SIGNAL_SCHEMA
from tickertone.settings import Settings
from tickertone.sources.topics import FolderTopic

TIMESTAMP_CASES = {
    "2025-02-12T14:43:31.860239+00:00": at("14:43:31.860239"),
    "2025-02-12T14:43:31.860239999Z": at("14:43:31.860239"),
    "2025-02-12T09:13:31-05:30": at("14:43:31"),
    "2025-02-12T15:43:31+0100": at("14:43:31"),
    "2025-02-12T16:43:31+02": at("14:43:31"),
    "2025-02-12T14:43:31": at("14:43:31"),
    "2025-02-12 14:43:31,5": at("14:43:31.5"),
    "2025-02-12T15:43+01:00": at("14:43"),
    "2025-02-12T14Z": at("14:00"),
    "20250212T144331Z": at("14:43:31"),
    "2025-02-12": at("00:00"),
    "2025-02-30T10:00:00Z": None,
    "2025-02-12T25:00:00Z": None,
    "2025-02-12T10:00:00+99:00": None,
    "2025-02-12T10:00:00 Europe/Paris": None,
    "2025": None,
    "1739371411": None,
    "14:43:31": None,
    "now": None,
    "": None,
    None: None,
}


def test_parses_iso_timestamps_as_utc_regardless_of_session_timezone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    texts = make_df(spark, "text string", [(text,) for text in TIMESTAMP_CASES])
    assert_same_rows(
        texts.select("text", parse_timestamp(F.col("text"))), TIMESTAMP_CASES.items()
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    cases = [
        (
            '{"ticker": "A", "close": "1.5", "volume": 3000000000}',
            "A",
            None,
            3_000_000_000,
        ),
        ('{"ticker": 12, "close": NaN, "volume": 1.0}', "12", math.nan, None),
        (
            '{"close": {"ticker": "inner"}, "ticker": [1], "volume": "7"}',
            "[1]",
            None,
            None,
        ),
        (
            '{"Ticker": "A", "close": "NaN", "volume": 99999999999999999999}',
            None,
            math.nan,
            None,
        ),
        (' {"ticker": " \\u00e9 ", "close": 2, "other": [{}]}\n', " é ", 2.0, None),
    ]
    messages = make_df(
        spark,
        MESSAGE_SCHEMA,
        [make_message(seq, case[0]) for seq, case in enumerate(cases)],
    )
    decoded = decode(messages, QUOTE_SCHEMA).select("seq", "ticker", "close", "volume")
    assert_same_rows(decoded, [(seq, *case[1:]) for seq, case in enumerate(cases)])


def test_quoted_infinity_parses_only_in_signals_with_canonical_spelling(spark):
    spellings = ['"+INF"', '"-INF"', '"+Infinity"', '"\\u002bINF"']
    spellings += ['"Infinity"', '"-Infinity"', "1e999"]
    payloads = [
        f'{{"ticker": "+INF", "close": {text}, "last_close" : {text}}}'
        for text in spellings
    ]
    messages = make_df(
        spark, MESSAGE_SCHEMA, [make_message(*args) for args in enumerate(payloads)]
    )
    expected_closes = [None] * 6 + [math.inf]
    assert_same_rows(
        decode(messages, QUOTE_SCHEMA).select("seq", "close"),
        enumerate(expected_closes),
    )
    expected_closes[4:6] = math.inf, -math.inf
    signals = decode(messages, SIGNAL_SCHEMA).filter("ticker = '+INF'")
    assert_same_rows(signals.select("seq", "last_close"), enumerate(expected_closes))


def test_article_list_with_trailing_content_returns_no_rows(spark):
    suffixes = ["", ',"x":1', ',"x":[]', "}", ",[]"]
    rows = [
        (seq, "A", at("10:00"), '[{"id": "a"}]' + suffix)
        for seq, suffix in enumerate(suffixes)
    ]
    assert collect_sorted_rows(
        flatten_articles(make_df(spark, "news_polls", rows)).select("seq")
    ) == [(0,)]


def test_reports_quarantine_reason_for_invalid_messages(spark):
    valid_json = '{"ticker": "A", "timestamp": "2025-02-12T10:00:00Z"}'
    single_quoted = valid_json.replace('"', "'")
    malformed = [
        " ",
        "null",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json * 2,
        f"{valid_json}}}",
        single_quoted,
    ]
    malformed += [
        valid_json + suffix
        for suffix in (',"x":1', ',"x":null', f',"body":{valid_json}', ',"x":{}}')
    ]
    expected_reasons = {
        None: "empty",
        b"": "empty",
        valid_json.encode().replace(b"A", b"\xff"): "malformed",
        **dict.fromkeys(malformed, "malformed"),
        "{}": "no_ticker",
        '{"ticker": "", "timestamp": 1739354400}': "no_time",
    }
    messages = make_df(
        spark,
        MESSAGE_SCHEMA,
        [
            make_message(seq, value)
            for seq, value in enumerate([*expected_reasons, valid_json])
        ],
    )
    invalid_messages = find_invalid_messages(messages, "timestamp").select(
        "seq", "reason"
    )
    assert_same_rows(invalid_messages, enumerate(expected_reasons.values()))


def test_finds_offset_gaps_within_and_across_bitmap_words(spark):
    offsets = [-2, *range(63), 64, 127, 128, 130, *range(192, 400), 2**40]
    rows = [make_message(offset, None) for offset in offsets]
    rows.append(make_message(500, None) | {"partition_no": 1})
    gaps = find_offset_gaps(
        make_df(spark, MESSAGE_SCHEMA, rows).withColumn("topic", F.lit("news"))
    )
    expected = [
        (low + 1, high - 1) for low, high in pairwise(offsets) if high - low > 1
    ]
    assert_same_rows(gaps.select("first_missing", "last_missing"), expected)


def test_published_signal_history_round_trips(spark, awkward_dir, tmp_path, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    settings = Settings(signal_topic=str(tmp_path / "topic"))
    publish_signal_history(spark, awkward_dir, settings)
    publish_result = publish_signal_history(spark, awkward_dir, settings)
    expected = run_sql(CURRENT_SIGNALS, awkward_dir)

    messages = publish_result.select(
        "seq", F.col("message_value").cast("binary").alias("value")
    )
    assert_same_rows(decode_signals(messages), expected)
    for row in collect_records(publish_result):
        fields = json.loads(row["message_value"], parse_constant=pytest.fail)
        assert list(fields) == [
            name for name in SIGNAL_SCHEMA.names if fields.get(name) is not None
        ]
        assert fields["ticker"] == row["message_key"]
        assert fields["window_start"].endswith("Z")

    published_signals = read_signals(spark, awkward_dir, settings)
    assert_same_rows(published_signals.drop("seq"), expected.drop_columns("seq"))
    window_starts = [
        row["window_start"] for row in collect_records(published_signals.orderBy("seq"))
    ]
    assert window_starts == sorted(window_starts)


def test_published_archives_round_trip(spark, awkward_dir, tmp_path):
    publish_result = publish_archives(
        spark, awkward_dir, Settings(output_dir=str(tmp_path))
    )
    for kind, label, schema in (
        ("quote", "quotes", QUOTE_SCHEMA),
        ("news", "news", NEWS_SCHEMA),
    ):
        expected = run_sql(
            f"SELECT * EXCLUDE (seq) FROM market_{label} ORDER BY seq", awkward_dir
        )
        messages = FolderTopic(spark, str(tmp_path / f"{kind}_topic")).read()
        decoded = decode(messages, schema).orderBy("seq").drop("seq").toArrow()
        assert_same_rows(decoded, expected)
        assert decoded["timestamp"].to_pylist() == expected["timestamp"].to_pylist()
        text_messages = messages.select(
            F.col("key").cast("string"), F.col("value").cast("string")
        )
        assert_same_rows(
            publish_result.filter(F.col("topic") == label).drop("topic", "seq"),
            text_messages,
        )


def polls(spark, *ticker_articles):
    rows = [
        (seq, ticker, at("10:00"), json.dumps(articles))
        for seq, (ticker, articles) in enumerate(ticker_articles)
    ]
    return make_df(spark, "news_polls", rows)


def test_nested_articles_do_not_fall_back_to_top_level_fields(spark):
    raw_articles = [
        {"title": "outer", "content": {"id": "a"}},
        "advert",
        {
            "title": "outer",
            "content": None,
            "provider": "Wire",
            "canonicalUrl": {"url": "u"},
        },
        json.dumps({"id": "only text"}),
        {"id": "", "provider": {"displayName": ""}},
    ]
    flattened = flatten_articles(
        polls(spark, ("A", raw_articles), ("A", {"id": "no list"}), ("A", []))
    )
    assert_same_rows(
        flattened.select("pos", "article_id", "headline", "publisher", "link"),
        [
            (0, "a", "", "unknown", ""),
            (2, None, "outer", "unknown", "u"),
            (4, None, "", "", ""),
        ],
    )


def test_deduplicates_by_id_globally_and_by_headline_per_ticker(spark):
    articles = [{"id": "x"}, {"title": "x"}]
    deduplicated = deduplicate_articles(
        flatten_articles(
            polls(spark, ("A", articles), ("B", articles), ("A", articles))
        )
    )
    assert collect_sorted_rows(deduplicated.select("seq", "pos")) == [
        (0, 0),
        (0, 1),
        (1, 1),
    ]
