"""DuckDB SQL reference queries for the jobs in `quality`."""

from tickertone.plans.common_sql import HAS_TICKER_AND_TIMESTAMP, momentum
from tickertone.plans.ingest_sql import IS_COMPLETE

QUOTE_RULE_VIOLATIONS = f"""
    SELECT seq, 'missing_key' AS rule, ticker FROM market_quotes WHERE NOT ({HAS_TICKER_AND_TIMESTAMP})
    UNION ALL SELECT seq, 'missing_value', ticker FROM market_quotes
        WHERE len(list_filter([open, high, low, close, volume, momentum_pct],
        lambda x: isfinite(x))) < 6
    UNION ALL SELECT seq, 'non_positive_price', ticker FROM market_quotes
        WHERE len(list_filter([open, high, low, close], lambda x: isfinite(x) AND x <= 0)) > 0
    UNION ALL SELECT seq, 'negative_volume', ticker FROM market_quotes WHERE volume < 0
    UNION ALL SELECT seq, 'outside_range', ticker FROM market_quotes
        WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
          AND (least(open, close) < low OR greatest(open, close) > high)
    UNION ALL SELECT seq, 'repeated_key', ticker FROM market_quotes WHERE {HAS_TICKER_AND_TIMESTAMP}
        QUALIFY seq > min(seq) OVER (PARTITION BY ticker, timestamp)"""

MOMENTUM_MISMATCHES = f"""
    WITH judged AS (
        SELECT q.seq, q.ticker, timestamp, momentum_pct, prev_close,
               {momentum("close", "prev_close")} AS expected_pct
        FROM (FROM market_quotes WHERE {HAS_TICKER_AND_TIMESTAMP} AND isfinite(close)) q
        LEFT JOIN previous_closes p
            ON p.ticker = q.ticker AND fetched_at BETWEEN timestamp - INTERVAL 12 HOUR AND timestamp
        QUALIFY row_number() OVER (PARTITION BY q.seq ORDER BY fetched_at DESC, p.seq DESC) = 1)
    SELECT * FROM judged
    WHERE momentum_pct IS NULL OR isnan(momentum_pct) <> isnan(expected_pct)
       OR (NOT isnan(momentum_pct - expected_pct) AND abs(momentum_pct - expected_pct) > 1e-6)"""

WATCHLIST_COVERAGE = f"""
    WITH tickers AS (
        SELECT ticker FROM watchlist UNION SELECT ticker FROM price_bars
        UNION SELECT ticker FROM news_polls)
    SELECT ticker, ticker IN (FROM watchlist) AS watched,
           (SELECT count(DISTINCT polled_at) FROM price_bars WHERE ticker = t.ticker) AS bar_polls,
           (SELECT count(DISTINCT polled_at) FROM price_bars
            WHERE ticker = t.ticker AND {IS_COMPLETE}) AS usable_polls,
           (SELECT count(*) FROM news_polls WHERE ticker = t.ticker) AS article_polls,
           ticker NOT IN (FROM watchlist)
               AND upper(trim(ticker, ' ')) IN (SELECT upper(trim(ticker, ' ')) FROM watchlist)
               AS misspelt
    FROM tickers t"""

QUOTE_GAPS = f"""
    SELECT ticker, lag(timestamp) OVER line AS gap_start, timestamp AS gap_end,
           (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER line)) / 1e6 AS gap_seconds
    FROM market_quotes WHERE {HAS_TICKER_AND_TIMESTAMP}
    WINDOW line AS (PARTITION BY ticker ORDER BY timestamp)
    QUALIFY gap_seconds > 120 AND gap_seconds <= 4 * 3600"""

STALE_RUNS = f"""
    WITH bars AS (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY timestamp, seq)
                  - row_number() OVER (
                      PARTITION BY ticker, open, high, low, close, volume ORDER BY timestamp, seq)
                          AS run
        FROM market_quotes WHERE {HAS_TICKER_AND_TIMESTAMP})
    SELECT first(seq ORDER BY timestamp, seq) AS first_seq, ticker, min(timestamp) AS run_start,
           max(timestamp) AS run_end, count(*) AS quote_count, close
    FROM bars GROUP BY ticker, open, high, low, close, volume, run
    HAVING run_end >= run_start + INTERVAL 2 MINUTE"""
