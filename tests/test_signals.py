"""Tests for the signal formula, sliding windows and dashboard values."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df, make_message, quote
from tests.compare import assert_same_rows, collect_sorted_rows
from tickertone.functions.numbers import format_two_decimals
from tickertone.functions.signal import SignalFormula
from tickertone.functions.times import MINUTE, SECOND
from tickertone.operators.dashboard import recent_signals
from tickertone.operators.signals import compute_signals
from tickertone.operators.windows import SlidingWindows, window_quotes, window_sentiment
from tickertone.schemas import MESSAGE_SCHEMA

SCORED_NEWS_SCHEMA = "ticker string, timestamp timestamp, compound double"

SIGNAL_CASES = [
    (0.0, 1.24, "Mixed / Neutral"),
    (0.0, 1.25, "Bullish"),
    (0.0, -1.25, "Bearish"),
    (0.0, 4.37, "Bullish"),
    (0.0, 4.375, "Strong Bullish"),
    (0.0, -4.375, "Strong Bearish"),
    (-0.5, 5.0, "Bullish"),
    (-1.0, 50.0, "Bearish"),
    (-1.0, math.inf, "Bearish"),
    (1.0, None, "Mixed / Neutral"),
    (1.0, math.nan, "Mixed / Neutral"),
    (None, 5.0, "Mixed / Neutral"),
    (math.nan, 5.0, "Mixed / Neutral"),
]


def test_thresholds_are_inclusive_and_missing_inputs_are_neutral(spark):
    input_df = make_df(spark, "sentiment double, momentum double", SIGNAL_CASES)
    signal = SignalFormula().signal(F.col("sentiment"), F.col("momentum"))
    assert_same_rows(input_df.select("*", signal), SIGNAL_CASES)


def test_window_requires_both_feeds_and_uses_last_close_by_event_time(spark):
    quote_rows = [
        quote("A", "10:03", 104, 4),
        quote("A", "10:02:30", 102, 2),
        quote("B", "10:02:30"),
    ]
    quotes_df = make_df(
        spark, "market_quotes", [{"seq": n, **row} for n, row in enumerate(quote_rows)]
    )
    news_df = make_df(
        spark,
        SCORED_NEWS_SCHEMA,
        [("A", at("10:00:30"), 0.25), ("C", at("10:00:30"), 1.0)],
    )
    assert collect_sorted_rows(compute_signals(quotes_df, news_df)) == [
        ("A", at("09:58"), at("10:03"), 0.25, 102, 2, "Bullish"),
        ("A", at("09:59"), at("10:04"), 0.25, 104, 3, "Strong Bullish"),
        ("A", at("10:00"), at("10:05"), 0.25, 104, 3, "Strong Bullish"),
    ]


@pytest.mark.parametrize(
    ("length", "slide"), [(300, 60), (420, 180), (90, 90), (3600, 45)]
)
def test_sliding_windows_match_reference_implementation(spark, length, slide):
    rng, origin = random.Random(length), at("00:00")
    quote_rows = [
        (
            n,
            rng.choice("AB"),
            origin + 15 * rng.randint(-700, 700) * SECOND,
            float(n),
            float(n),
        )
        for n in range(200)
    ]
    expected = []
    for ticker in "AB":
        for window_index in range(-20_000 // slide, 20_000 // slide):
            start = origin + window_index * slide * SECOND
            end = start + length * SECOND
            window_rows = sorted(
                (ts, seq)
                for seq, key, ts, _, _ in quote_rows
                if key == ticker and start <= ts < end
            )
            if window_rows:
                mean = sum(seq for _, seq in window_rows) / len(window_rows)
                expected.append(
                    (
                        ticker,
                        start,
                        end,
                        len(window_rows),
                        float(window_rows[-1][1]),
                        mean,
                    )
                )
    schema = "seq bigint, ticker string, timestamp timestamp, close double, momentum_pct double"
    windows = SlidingWindows(length * SECOND, slide * SECOND)
    assert_same_rows(
        window_quotes(make_df(spark, schema, quote_rows), windows), expected
    )


@pytest.mark.parametrize("slide", [timedelta(0), 6 * MINUTE])
def test_sliding_windows_reject_invalid_slide(slide):
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(5 * MINUTE, slide)


def test_mean_sentiment_does_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    rows = [
        ("A", at("10:00") + n * SECOND, rng.randint(-9999, 9999) / 1e4)
        for n in range(900)
    ]
    news_df = make_df(spark, SCORED_NEWS_SCHEMA, rows)
    assert collect_sorted_rows(
        window_sentiment(news_df.repartition(7))
    ) == collect_sorted_rows(window_sentiment(news_df))


def test_format_two_decimals_matches_printf_rounding(spark):
    rng = random.Random(4)
    values = [n / 1000 for n in range(-3005, 3005, 5)]
    values += [rng.uniform(-1e9, 1e9) for _ in range(500)]
    values += [0.0, -0.0, -1e-300, 0.0049999, 0.05, 0.0005, 1e15]
    values += [
        2.0**45,
        2.0**46 - 2**-7,
        2.0**46 + 3 / 32,
        1e15 + 0.125,
        2.0**63,
        -1e23,
        1.7e308,
    ]
    values += [
        rng.uniform(-1, 1) * 2.0**exponent
        for exponent in [*range(35, 70)] * 20 + [200, 1023]
    ]
    expected = [(n, f"{value:+.2f}%") for n, value in enumerate(values)]
    values += [None, math.nan, -math.inf]
    expected += [(n, None) for n in range(len(expected), len(values))]
    values_df = make_df(spark, "n int, value double", enumerate(values))
    assert_same_rows(
        values_df.select("n", format_two_decimals("value", suffix="%", sign="+")),
        expected,
    )


@pytest.mark.parametrize("junk", [0, 10, 50])
def test_recent_signals_fills_buffer_despite_trailing_malformed_messages(spark, junk):
    # The malformed messages are synthetic test data.
    payloads = [{"ticker": "A", "window_start": at("10:00")}] * 40 + ["junk"] * junk
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [make_message(seq, payload) for seq, payload in enumerate(payloads)],
    )
    assert collect_sorted_rows(recent_signals(messages_df, 3).select("seq")) == [
        (37,),
        (38,),
        (39,),
    ]
