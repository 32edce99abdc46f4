"""Tests for report ties and boundaries, using small synthetic inputs and hand-computed results.

A headline's score is s / sqrt(s * s + 15), rounded to four decimals, where s is its valence sum.
"""

import json
import math
from datetime import timedelta

import pytest

from tests.builders import at, make_message, news, quote, write_table
from tests.compare import assert_same_rows
from tickertone.cli import jobs

RALLY = 0.4588
RECALL = -0.4588
FRAUD = -0.6597
GUIDANCE_CUT = -0.6369
DAY = at("00:00").date()
DAY_BEFORE = at("00:00", 11).date()
NEUTRAL = "Mixed / Neutral"


@pytest.fixture
def run(spark, empty_dir, configure):
    """Return a function that writes input tables, numbering `seq` from 0, and runs a job."""
    configure("spark.sql.shuffle.partitions", 2)

    def run_job(job_name, **tables):
        for table, rows in tables.items():
            if table.endswith("_messages"):
                metadata = [
                    {"appended_at": at(f"11:{seq:02d}")} for seq in range(len(rows))
                ]
                rows = [
                    make_message(seq, row) | metadata[seq]
                    for seq, row in enumerate(rows)
                ]
            write_table(
                empty_dir, table, [{"seq": seq} | row for seq, row in enumerate(rows)]
            )
        return jobs()[job_name](spark, empty_dir)

    return run_job


def signal(ticker, start_time, label=NEUTRAL, sentiment=0.0, momentum=0.0, close=None):
    window = {
        "window_start": at(start_time),
        "window_end": at(start_time) + timedelta(minutes=5),
    }
    metrics = {
        "avg_sentiment": sentiment,
        "avg_momentum_pct": momentum,
        "last_close": close,
    }
    return {"ticker": ticker, **window, **metrics, "signal": label}


def bar(ticker, poll_time, bar_time, prices=(1.0, 1.0, 1.0, 1.0), volume=1.0):
    ohlcv = dict(
        zip(("open", "high", "low", "close", "volume"), (*prices, volume), strict=True)
    )
    time_fields = {
        "polled_at": at(poll_time),
        "bar_ts": at(bar_time),
        "session_date": DAY,
    }
    return {"ticker": ticker, **time_fields, **ohlcv}


def poll(ticker, poll_time, **titles):
    articles_json = json.dumps(
        [{"id": key[0], "title": title} for key, title in titles.items()]
    )
    return {"ticker": ticker, "polled_at": at(poll_time), "articles": articles_json}


def test_resample_bars_uses_latest_revision_and_excludes_window_end(run):
    bars = [
        bar("A", "10:01", "10:00", (9.0, 99.0, 1.0, 9.0)),
        bar("A", "10:06", "10:00", (10.0, 12.0, 9.0, 11.0), 5.0),
        bar("A", "10:06", "10:04", (11.0, 16.0, 10.0, 15.0), 2.5),
        bar("A", "10:06", "10:05", (15.0, 15.0, 5.0, 5.0)),
    ]
    closes = [
        {"ticker": "A", "session_date": DAY, "prev_close": p} for p in (1.0, 10.0)
    ]
    assert_same_rows(
        run("resample_bars", price_bars=bars, previous_closes=closes),
        [("A", at("10:00"), 2, 10.0, 16.0, 9.0, 15.0, 7.5, 50.0)]
        + [("A", at("10:05"), 1, 15.0, 15.0, 5.0, 5.0, 1.0, -50.0)],
    )


def test_late_message_audit_flags_lag_over_two_minutes(run):
    event_times = ["10:10:30", "10:08:30", "10:08:29", "10:07:59", "10:03:59"]
    audit_df = run(
        "late_message_audit",
        quote_messages=[quote("A", event_time) for event_time in event_times],
        news_messages=[news("A", "09:00")],
    )
    closed_counts = {2: 0, 3: 1, 4: 5}
    expected = [
        ("quotes", seq, "A", at(event_times[seq]), at(event_times[0]), n)
        for seq, n in closed_counts.items()
    ]
    assert_same_rows(audit_df, expected)


def test_headline_summary_conflict_requires_opposite_polarity(run):
    rows = [
        news(None, "10:00") | {"summary": text}
        for text in ("fraud", "rally", None, "dull")
    ]
    assert_same_rows(
        run("headline_summary_conflicts", market_news=rows), [(0, None, RALLY, FRAUD)]
    )


def test_lexicon_usage_counts_hits_headlines_and_tickers_separately(run):
    headlines = [
        ("A", "rally, rally"),
        ("A", "never rally"),
        (None, "rally on guidance cut"),
    ]
    usage_df = run(
        "lexicon_usage", market_news=[news(t, "10:00", text) for t, text in headlines]
    )
    assert_same_rows(
        usage_df.filter("hits > 0 or term = 'guidance cut'"),
        [
            ("rally", "finance", 4, 3, 1, 1.13),
            ("guidance cut", "finance", 0, 0, 0, None),
        ],
    )


def test_unscored_terms_count_once_per_headline_and_exclude_rare_terms(run):
    headlines = ["Moon moon rally"] * 3 + ["rare"] + ["rally"] * 296 + [None]
    terms_df = run(
        "approx_unscored_terms", market_news=[news("A", "10:00", h) for h in headlines]
    )
    assert_same_rows(terms_df, [(DAY, "moon", 300, 3)])


def test_fusion_coverage_groups_by_window_start_date(run):
    coverage_df = run(
        "fusion_coverage",
        market_news=[news("A", "00:01")] * 2,
        market_quotes=[quote("A", "00:03")],
    )
    assert_same_rows(coverage_df, [("A", DAY_BEFORE, 1, 2, 0), ("A", DAY, 2, 0, 2)])


def test_tumbling_signals_average_records_not_subwindow_averages(run):
    quotes = [
        quote("A", "10:00", 1, 0),
        quote("A", "10:15", 2, -3),
        quote("A", "10:15", 3, -6),
    ]
    assert_same_rows(
        run(
            "tumbling_signals",
            market_news=[news("A", "10:14:59")],
            market_quotes=quotes,
        ),
        [
            (15, "A", at("10:00"), at("10:15"), RALLY, 1.0, 0.0, "Bullish"),
            (60, "A", at("10:00"), at("11:00"), RALLY, 3.0, -3.0, NEUTRAL),
            (1440, "A", at("00:00"), at("00:00", 13), RALLY, 3.0, -3.0, NEUTRAL),
        ],
    )


def test_phrases_change_signal_only_when_momentum_is_known(run):
    changes_df = run(
        "phrase_signal_changes",
        market_news=[news(ticker, "10:00", "guidance cut") for ticker in "AB"],
        market_quotes=[quote("A", "10:04"), quote("B", "10:04", momentum_pct=math.nan)],
    )
    assert_same_rows(
        changes_df, [("A", at("10:00"), 0.0, GUIDANCE_CUT, NEUTRAL, "Strong Bearish")]
    )


BUFFERED_SIGNALS = [
    signal("a", "10:01"),
    signal("B", "10:01"),
    signal("a", "10:01"),
    signal("a", "10:00"),
]


def test_dashboard_trends_sort_by_window_then_seq(run):
    points_df = run("dashboard_trends", signal_messages=BUFFERED_SIGNALS).select(
        "ticker", "point_no", "seq"
    )
    assert_same_rows(points_df, [("a", 1, 3), ("a", 2, 0), ("a", 3, 2), ("B", 1, 1)])


def test_dashboard_feed_sorts_by_window_desc_then_ticker_code_point_then_seq_desc(run):
    feed_df = run("dashboard_feed", signal_messages=BUFFERED_SIGNALS).select(
        "position", "seq"
    )
    assert_same_rows(feed_df, [(1, 1), (2, 2), (3, 0), (4, 3)])


def test_reverted_label_counts_as_two_changes(run):
    labels = ["Bullish", "Bullish", "bullish", None, "Bullish", "Bullish"]
    messages = [signal("A", "10:00", label) for label in labels] + [
        signal("A", "10:01", "Bearish")
    ]
    assert_same_rows(
        run("signal_revisions", signal_messages=messages),
        [
            ("A", at("10:00"), 5, "Bullish", "Bullish", 2, at("11:00"), at("11:04")),
            ("A", at("10:01"), 1, "Bearish", "Bearish", 0, at("11:06"), at("11:06")),
        ],
    )


def test_latest_signal_is_last_revision_of_newest_window(run):
    history = [
        signal("A", "10:01", "old"),
        signal("A", "10:01", "new"),
        signal("A", "10:00"),
    ]
    latest_df = run("latest_signal", signal_history=[*history, signal("B", "10:03:59")])
    assert_same_rows(
        latest_df.select("ticker", "signal", "minutes_behind"),
        [("A", "new", 2), ("B", NEUTRAL, 0)],
    )


LABELS_BY_TIME = {
    "10:00": "Bullish",
    "10:01": "Bullish",
    "10:02": "Bearish",
    "10:04": "Bearish",
}
STORED_SIGNALS = [signal("A", "10:01", "superseded")] + [
    signal("A", start_time, label, close=float(n) or None)
    for n, (start_time, label) in enumerate(LABELS_BY_TIME.items())
]


def test_missing_window_ends_episode(run):
    assert_same_rows(
        run("signal_episodes", signal_history=STORED_SIGNALS),
        [
            ("A", at("10:00"), at("10:06"), "Bullish", 2, None, 1.0),
            ("A", at("10:02"), at("10:07"), "Bearish", 1, 2.0, 2.0),
            ("A", at("10:04"), at("10:09"), "Bearish", 1, 3.0, 3.0),
        ],
    )


def test_transitions_require_windows_exactly_one_minute_apart(run):
    assert_same_rows(
        run("signal_transitions", signal_history=STORED_SIGNALS),
        [("Bullish", "Bullish", 1, 0.5), ("Bullish", "Bearish", 1, 0.5)],
    )


def test_market_breadth_includes_unknown_labels_only_in_ticker_count(run):
    assert_same_rows(
        run(
            "market_breadth",
            signal_history=[*STORED_SIGNALS, signal("B", "10:01", "bullish")],
        ),
        [
            (at("10:00"), 1, 1, 0, 1.0, None),
            (at("10:01"), 2, 1, 0, 0.5, 0),
            (at("10:02"), 1, 0, 1, -1.0, -2),
            (at("10:04"), 1, 0, 1, -1.0, None),
        ],
    )


def test_top_signals_break_clamped_score_ties_by_ticker(run):
    history = [
        signal(ticker, "10:00", momentum=5.0 + n) for n, ticker in enumerate("BCDEFa")
    ]
    history += [
        signal("X", "10:00", momentum=-1.25),
        signal("Y", "10:00", momentum=-1.2),
    ]
    history += [signal("Z", "10:00", sentiment=1.0, momentum=math.nan)]
    assert_same_rows(
        run("top_signals", signal_history=history).drop("window_start"),
        [("bullish", n + 1, t, 0.4) for n, t in enumerate("BCDEF")]
        + [("bearish", 1, "X", -0.1)],
    )


def test_divergence_includes_sentiment_threshold_and_excludes_flat_prices(run):
    metrics = [(0.9, 0.0), (0.15, -0.1), (-0.15, 0.1), (0.149, -9.0), (0.9, -math.inf)]
    history = [
        signal("A", f"10:0{n}", NEUTRAL, *pair) for n, pair in enumerate(metrics)
    ]
    assert_same_rows(
        run("sentiment_divergence", signal_history=history),
        [("A", DAY, 4, 1, 1, at("10:01"))],
    )


def test_previous_close_is_valid_for_twelve_hours_after_fetch(run):
    event_times = ["00:59:59", "01:00", "13:00", "13:00:01"]
    audit_df = run(
        "momentum_audit",
        market_quotes=[
            quote("A", event_time, 110.0, 10.0) for event_time in event_times
        ],
        previous_closes=[
            {"ticker": "A", "fetched_at": at("01:00"), "prev_close": p}
            for p in (1.0, 100.0)
        ],
    )
    assert_same_rows(
        audit_df, [(seq, "A", at(event_times[seq]), 10.0, None, 0.0) for seq in (0, 3)]
    )


def test_watchlist_coverage_reports_inactive_unwatched_and_misspelled_tickers(run):
    coverage_df = run(
        "watchlist_coverage",
        watchlist=[{"ticker": ticker} for ticker in ("A", "A", "")],
        price_bars=[bar("A", "10:01", "10:00")] * 2
        + [bar("A", "10:02", "10:00", volume=math.nan)],
        news_polls=[poll(" a", "10:00"), poll("B", "10:00")],
    )
    assert_same_rows(
        coverage_df,
        [("A", True, 2, 1, 0, False), ("", True, 0, 0, 0, False)]
        + [(" a", False, 0, 0, 1, True), ("B", False, 0, 0, 1, False)],
    )


def test_feed_gap_is_over_two_minutes_and_at_most_four_hours(run):
    event_times = [
        "10:00",
        "10:02",
        "10:04:00.5",
        "10:04:00.5",
        "14:04:00.5",
        "18:04:01",
    ]
    assert_same_rows(
        run(
            "quote_feed_gaps",
            market_quotes=[quote("A", event_time) for event_time in event_times],
        ),
        [
            ("A", at(event_times[1]), at(event_times[2]), 120.5),
            ("A", at(event_times[3]), at(event_times[4]), 14400.0),
        ],
    )


# Four signals, five minutes apart, with forward returns of -50%, +100%, -25% and 0%.
TRADE_TABLES = {
    "signal_history": [
        signal("A", f"10:{5 * n:02d}", "Bullish", 0.5, -5.0) for n in range(4)
    ],
    "market_quotes": [
        quote("A", f"10:{5 * n:02d}", close)
        for n, close in enumerate([100, 50, 100, 75, 75])
    ],
}


def test_hit_rates_use_exact_median_and_count_zero_return_as_miss(run):
    assert_same_rows(
        run("signal_hit_rates", **TRADE_TABLES),
        [("Bullish", 5, 4, 6.25, -12.5, 0.25), ("Bullish", 15, 2, 12.5, 12.5, 0.5)],
    )


def test_backtest_drawdown_uses_zero_as_initial_peak(run):
    assert_same_rows(
        run("signal_strategy_backtest", **TRADE_TABLES), [("A", 4, 1, 25.0, 50.0)]
    )


def test_weight_sweep_trade_threshold_is_inclusive(run):
    sweep_df = run("signal_weight_sweep", **TRADE_TABLES)
    assert sweep_df.count() == 22
    assert_same_rows(
        sweep_df.filter("weight_pct in (60, 90)"),
        [(60, 10, 4, 0.5, -6.25), (60, 35, 0, None, None)]
        + [(90, threshold, 4, 0.25, 6.25) for threshold in (10, 35)],
    )


def test_publisher_scorecard_normalizes_publisher_names(run):
    stories = [
        ("10:05", " Wire", "recall"),
        ("10:20", "wire", "rally"),
        ("10:05", "WIRE", "dull"),
    ]
    stories += [("12:00", None, "rally"), ("12:00", " ", "rally")]
    rows = [
        news("A", event_time, text) | {"publisher": publisher}
        for event_time, publisher, text in stories
    ]
    assert_same_rows(
        run(
            "publisher_scorecard",
            market_news=rows,
            market_quotes=TRADE_TABLES["market_quotes"],
        ),
        [("wire", 3, 1, 0.0, 2, 0.5), ("unknown", 2, 1, RALLY, 0, None)],
    )


def test_lead_lag_detects_news_leading_prices_by_one_minute(run):
    lags_df = run(
        "sentiment_lead_lag",
        market_news=[news("A", "10:00", "rally"), news("A", "10:01", "recall")],
        market_quotes=[
            quote("A", f"10:0{n}:59", close) for n, close in enumerate([100, 110, 99])
        ],
    )
    expected_by_lag = {0: (1, None), 1: (2, 1.0), 2: (1, None)}
    assert_same_rows(
        lags_df, [(lag, *expected_by_lag.get(lag, (0, None))) for lag in range(-10, 11)]
    )


def test_decayed_sentiment_has_half_life_of_thirty_whole_minutes(run):
    rows = [news("A", "10:00:59", "rally"), news("A", "10:30:00", "recall")]
    assert_same_rows(
        run("decayed_sentiment", market_news=rows),
        [("A", at("10:00"), 1.0, RALLY), ("A", at("10:30"), 1.5, RECALL / 3)],
    )


def test_syndicated_story_requires_two_distinct_links_for_same_ticker(run):
    stories = [("A", "Big  News ", "x"), ("A", "big news", "y"), ("A", "big news", "y")]
    stories += [("A", "big news", ""), ("B", "big news", "z"), ("B", "big news", "z")]
    rows = [
        news(t, "10:00", text) | {"link": link, "publisher": link}
        for t, text, link in stories
    ]
    assert_same_rows(
        run("syndicated_stories", market_news=rows),
        [("A", DAY, "big news", 2, 3, at("10:00"), at("10:00"), "x")],
    )


def test_article_sightings_sort_by_poll_time_then_seq_then_position(run):
    polls = [
        poll("C", "10:01", x1="", x2="last"),
        *[poll(t, "10:00", x="") for t in "BA"],
    ]
    assert_same_rows(
        run("article_sightings", news_polls=polls),
        [("x", at("10:00"), "B", at("10:01"), "last", 3, 3, 2)],
    )


def test_spillover_stops_after_ten_iterations(run):
    polls = [poll("A", "10:00", x="rally"), poll("B", "10:00", x="recall")]
    # By symmetry, each iteration maps v to (s - v) / 2, where s is the ticker's own sentiment.
    # After ten iterations, v = s * 342 / 1024.
    assert_same_rows(
        run("sentiment_spillover", news_polls=[*polls, poll("C", "10:00", y="fraud")]),
        [
            ("A", RALLY, RALLY * 342 / 1024),
            ("B", RECALL, RECALL * 342 / 1024),
            ("C", FRAUD, FRAUD),
        ],
    )
