"""DuckDB reference queries for the jobs in `history`."""

from tickertone.plans.common_sql import (
    CURRENT_SIGNALS,
    DIRECTION,
    SIGNAL_FIELDS,
    composite_score,
    signal_label,
    utc_date,
)
from tickertone.plans.messages_sql import DECODED_SIGNALS
from tickertone.plans.signals_sql import MARKET_SIGNALS

_WINDOW_DATE = utc_date("window_start")

_FINITE_SIGNALS = f"""
    SELECT * FROM ({CURRENT_SIGNALS}) WHERE isfinite(avg_sentiment)
               AND isfinite(avg_momentum_pct)"""

COMPACTED_HISTORY = f"SELECT *, {_WINDOW_DATE} AS window_date FROM ({CURRENT_SIGNALS})"

REVISED_HISTORY = f"""
    WITH versions AS (
        SELECT *, false AS is_message FROM signal_history
        UNION ALL SELECT *, true FROM ({DECODED_SIGNALS}))
    SELECT {SIGNAL_FIELDS},
           CASE WHEN NOT is_message THEN 'kept'
                WHEN bool_and(is_message) OVER (PARTITION BY ticker, window_start) THEN 'inserted'
                ELSE 'replaced' END AS action
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY ticker, window_start ORDER BY is_message DESC, seq DESC) = 1"""

BACKFILLED_HISTORY = f"""
    WITH fresh AS MATERIALIZED (SELECT *, {_WINDOW_DATE} AS window_date FROM ({MARKET_SIGNALS}))
    SELECT *, 'backfill' AS origin FROM fresh
    UNION ALL
    SELECT {SIGNAL_FIELDS}, window_date, 'history' FROM ({COMPACTED_HISTORY})
    WHERE window_date NOT IN (SELECT window_date FROM fresh)"""

LATEST_SIGNALS = f"""
    SELECT {SIGNAL_FIELDS},
           (epoch_us(max(window_start) OVER ()) - epoch_us(window_start)) // 60000000
               AS minutes_behind
    FROM signal_history
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY window_start DESC, seq DESC) = 1"""

RELABELLED_SIGNALS = f"""
    SELECT * EXCLUDE (seq) REPLACE ({signal_label()} AS signal), {composite_score()} AS score
    FROM ({CURRENT_SIGNALS})"""

MISLABELLED_SIGNALS = f"""
    SELECT DISTINCT seq, ticker, window_start, signal, {composite_score()} AS score,
           {signal_label()} AS expected_signal
    FROM signal_history WHERE signal <> expected_signal"""

SIGNAL_EPISODES = f"""
    WITH steps AS (
        SELECT *, coalesce(lag(signal) OVER line <> signal
                           OR lag(window_start) OVER line + INTERVAL 1 MINUTE <> window_start,
                           true) AS opens
        FROM ({CURRENT_SIGNALS}) WINDOW line AS (PARTITION BY ticker ORDER BY window_start))
    SELECT ticker, min(window_start) AS episode_start,
           last(window_end ORDER BY window_start) AS episode_end, signal, count(*) AS windows,
           first(last_close ORDER BY window_start) AS first_close,
           last(last_close ORDER BY window_start) AS final_close
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY ticker ORDER BY window_start) AS episode
          FROM steps)
    GROUP BY ticker, episode, signal"""

SIGNAL_TRANSITIONS = f"""
    WITH signals AS ({CURRENT_SIGNALS})
    SELECT a.signal AS from_signal, b.signal AS to_signal, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY a.signal) AS share
    FROM signals a
    JOIN signals b ON b.ticker = a.ticker AND b.window_start = a.window_start + INTERVAL 1 MINUTE
    GROUP BY a.signal, b.signal"""

MARKET_BREADTH = f"""
    WITH moods AS (
        SELECT window_start, count(*) AS tickers, count(*) FILTER ({DIRECTION} = 1) AS bullish,
               count(*) FILTER ({DIRECTION} = -1) AS bearish
        FROM ({CURRENT_SIGNALS}) GROUP BY ALL)
    SELECT b.*, (b.bullish - b.bearish) / b.tickers AS breadth,
           (b.bullish - b.bearish) - (a.bullish - a.bearish) AS net_change
    FROM moods b LEFT JOIN moods a ON a.window_start = b.window_start - INTERVAL 1 MINUTE"""

TOP_SIGNALS = f"""
    WITH scored AS (
        SELECT window_start, ticker, {composite_score()} AS score,
               CASE WHEN score >= 0.1e0 THEN 'bullish'
                   WHEN score <= -0.1e0 THEN 'bearish' END AS side
        FROM ({_FINITE_SIGNALS}))
    SELECT window_start, side,
           CAST(row_number() OVER (
               PARTITION BY window_start, side ORDER BY abs(score) DESC, ticker) AS INTEGER)
                   AS place,
           ticker, score
    FROM scored WHERE side IS NOT NULL QUALIFY place <= 5"""

SENTIMENT_DIVERGENCE = f"""
    SELECT ticker, {_WINDOW_DATE} AS day, count(*) AS windows,
           count(*) FILTER (falling) AS good_news_falling,
           count(*) FILTER (rising) AS bad_news_rising,
           min(window_start) FILTER (falling OR rising) AS first_divergence
    FROM (SELECT *, avg_sentiment >= 0.15e0 AND avg_momentum_pct < 0 AS falling,
                 avg_sentiment <= -0.15e0 AND avg_momentum_pct > 0 AS rising
          FROM ({_FINITE_SIGNALS}))
    GROUP BY ALL"""
