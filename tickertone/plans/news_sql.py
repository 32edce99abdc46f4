"""DuckDB SQL reference queries for the jobs in `news`."""

from tickertone.plans.common_sql import (
    HAS_TICKER_AND_TIMESTAMP,
    WHITESPACE_PATTERN,
    mean_compound,
    price_at,
    utc_date,
)
from tickertone.plans.ingest_sql import LISTED_ARTICLES
from tickertone.plans.scoring_sql import SCORED_NEWS

_NEWS = f"FROM ({SCORED_NEWS}) WHERE {HAS_TICKER_AND_TIMESTAMP}"

_PRICES = f"FROM market_quotes WHERE {HAS_TICKER_AND_TIMESTAMP} AND isfinite(close) AND close > 0"

_MINUTE = "time_bucket(INTERVAL 1 MINUTE, timestamp)"

PRICE_REACTIONS = f"""
    SELECT *, (price_after - price_before) / price_before * 100 AS return_pct
    FROM (SELECT seq, ticker, timestamp, compound,
                 {price_at("n.ticker", "n.timestamp")} AS price_before,
                 {price_at("n.ticker", "n.timestamp + INTERVAL 5 MINUTE")} AS price_after
          FROM ({_NEWS}) n)"""

PUBLISHER_SCORECARD = f"""
    SELECT coalesce(nullif(lower(trim(publisher, ' ')), ''), 'unknown') AS publisher,
           count(*) AS headlines, count(DISTINCT r.ticker) AS tickers,
           {mean_compound()} AS avg_sentiment,
           count(return_pct) FILTER (abs(compound) >= 0.15e0) AS calls,
           avg(CAST(return_pct * compound > 0 AS INTEGER))
               FILTER (abs(compound) >= 0.15e0) AS hit_rate
    FROM ({PRICE_REACTIONS}) r JOIN market_news USING (seq) GROUP BY 1"""

LEAD_LAG_CORRELATIONS = f"""
    WITH tones AS (
        SELECT ticker, {_MINUTE} AS slot, {mean_compound()} AS tone {_NEWS} GROUP BY ALL),
    closes AS (
        SELECT ticker, {_MINUTE} AS slot, last(close ORDER BY timestamp, seq) AS close
        {_PRICES} GROUP BY ALL),
    pairs AS (
        SELECT (epoch_us(b.slot) - epoch_us(t.slot)) // 60000000 AS distance, tone,
               (b.close - a.close) / a.close AS move
        FROM closes a JOIN closes b ON b.ticker = a.ticker AND b.slot = a.slot + INTERVAL 1 MINUTE
        JOIN tones t ON t.ticker = b.ticker
            AND t.slot BETWEEN b.slot - INTERVAL 10 MINUTE AND b.slot + INTERVAL 10 MINUTE)
    SELECT CAST(range AS INTEGER) AS lag_minutes, count(move) AS pairs,
           if(min(tone) < max(tone) AND min(move) < max(move), corr(tone, move), NULL)
               AS correlation
    FROM range(-10, 11) LEFT JOIN pairs ON distance = range GROUP BY ALL"""

DAILY_SUMMARY = f"""
    WITH prices AS (
        SELECT ticker, {utc_date("timestamp")} AS day, count(*) AS quote_count,
               first(close ORDER BY timestamp, seq) AS first_close,
               last(close ORDER BY timestamp, seq) AS last_close,
               min(close) AS min_close, max(close) AS max_close
        {_PRICES} GROUP BY ALL),
    tones AS (
        SELECT ticker, {utc_date("timestamp")} AS day, count(*) AS news_count,
               count(*) FILTER (compound >= 0.15e0) AS bullish,
               count(*) FILTER (compound <= -0.15e0) AS bearish, {mean_compound()} AS avg_sentiment
        {_NEWS} GROUP BY ALL)
    SELECT ticker, day, coalesce(quote_count, 0) AS quote_count, first_close, last_close, min_close,
           max_close, coalesce(news_count, 0) AS news_count, coalesce(bullish, 0) AS bullish,
           coalesce(bearish, 0) AS bearish, avg_sentiment
    FROM prices FULL JOIN tones USING (ticker, day)"""

DECAYED_SENTIMENT = f"""
    WITH records AS MATERIALIZED (SELECT ticker, {_MINUTE} AS slot, compound {_NEWS}),
    weighted AS (
        SELECT m.ticker, m.slot AS minute_start, compound,
               pow(0.5e0, (epoch(m.slot) - epoch(r.slot)) / 1800) AS share
        FROM (SELECT DISTINCT ticker, slot FROM records) m
        JOIN records r ON r.ticker = m.ticker AND r.slot <= m.slot)
    SELECT ticker, minute_start, sum(share) AS weight,
           sum(share * compound) / sum(share) AS sentiment
    FROM weighted GROUP BY ALL"""

SYNDICATED_STORIES = f"""
    SELECT ticker, {utc_date("timestamp")} AS day,
           trim(regexp_replace(lower(headline), '{WHITESPACE_PATTERN}', ' ', 'g'), ' ') AS story,
           count(DISTINCT link) AS links, count(*) AS records, min(timestamp) AS first_seen,
           max(timestamp) AS last_seen, first(publisher ORDER BY timestamp, seq) AS first_publisher
    FROM market_news WHERE {HAS_TICKER_AND_TIMESTAMP} AND link <> '' AND story <> ''
    GROUP BY ALL HAVING links >= 2"""

ARTICLE_TRACES = f"""
    SELECT article_id, min(polled_at) AS first_seen,
           first(ticker ORDER BY polled_at, seq, pos) AS first_ticker, max(polled_at) AS last_seen,
           last(headline ORDER BY polled_at, seq, pos) AS last_headline,
           count(DISTINCT seq) AS polls,
           count(DISTINCT ticker) AS tickers, count(DISTINCT headline) AS headlines
    FROM ({LISTED_ARTICLES}) WHERE article_id IS NOT NULL GROUP BY ALL"""
