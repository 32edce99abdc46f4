"""DuckDB SQL reference queries for the jobs in `ingest`."""

from tickertone.plans.common_sql import HAS_TICKER_AND_TIMESTAMP, momentum
from tickertone.plans.messages_sql import DECODED_NEWS

IS_COMPLETE = (
    "len(list_filter([open, high, low, close, volume], lambda x: NOT isnan(x))) = 5"
)

IS_WATCHED = "ticker IN (SELECT ticker FROM watchlist)"

ARTICLE_KEY = "article_id, if(article_id IS NULL, ticker, ''), if(article_id IS NULL, headline, '')"

_SESSION_CLOSES = """
    SELECT ticker, session_date, prev_close FROM previous_closes
    QUALIFY row_number() OVER (PARTITION BY ticker, session_date ORDER BY seq DESC) = 1"""

WATCHED_BARS = f"SELECT * FROM price_bars WHERE {IS_WATCHED}"

COMPLETE_BARS = f"SELECT * FROM price_bars WHERE {IS_COMPLETE}"

LATEST_BAR_PER_POLL = f"""
    SELECT * FROM price_bars WHERE {IS_WATCHED} AND {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY ticker, polled_at ORDER BY bar_ts DESC, seq DESC) = 1"""

BAR_MOMENTUM = f"""
    SELECT ticker, polled_at, session_date, close, prev_close,
           {momentum("close", "prev_close")} AS momentum_pct
    FROM ({LATEST_BAR_PER_POLL}) LEFT JOIN ({_SESSION_CLOSES}) USING (ticker, session_date)"""

POLLED_QUOTES = f"""
    SELECT ticker, polled_at AS timestamp, open, high, low, close,
           try_cast(trunc(volume) AS BIGINT) AS volume,
           {momentum("close", "prev_close")} AS momentum_pct
    FROM ({LATEST_BAR_PER_POLL}) LEFT JOIN ({_SESSION_CLOSES}) USING (ticker, session_date)"""

LISTED_ARTICLES = """
    WITH lists AS (
        SELECT seq, ticker, polled_at,
               CASE WHEN json_valid(articles) THEN json_extract(articles, '$[*]') END AS items
        FROM news_polls),
    items AS (
        SELECT seq, ticker, polled_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM lists),
    objects AS (
        SELECT *, if(json_type(item, '$.content') = 'OBJECT', item -> '$.content', item) AS body
        FROM items WHERE json_type(item) = 'OBJECT')
    SELECT seq, CAST(place - 1 AS INTEGER) AS pos, ticker, polled_at,
           nullif(body ->> '$.id', '') AS article_id,
           coalesce(body ->> '$.title', '') AS headline,
           coalesce(body ->> '$.summary', '') AS summary,
           coalesce(body ->> '$.provider.displayName', 'unknown') AS publisher,
           coalesce(body ->> '$.canonicalUrl.url', '') AS link
    FROM objects"""

DISTINCT_ARTICLES = f"""
    SELECT seq, pos, ticker, polled_at AS timestamp, headline, summary, publisher, link
    FROM ({LISTED_ARTICLES})
    QUALIFY row_number() OVER (PARTITION BY {ARTICLE_KEY} ORDER BY polled_at, seq, pos) = 1"""

FIRST_SEEN_ARTICLES = f"""
    SELECT seq, pos, ticker, polled_at AS timestamp, headline, summary, publisher, link
    FROM ({LISTED_ARTICLES}) WHERE {IS_WATCHED}
    QUALIFY row_number() OVER (PARTITION BY {ARTICLE_KEY} ORDER BY polled_at, seq, pos) = 1"""

MERGED_NEWS = f"""
    WITH records AS (
        SELECT 'archive' AS origin, 1 AS source_no, * FROM market_news
        UNION ALL BY NAME SELECT 'topic' AS origin, 2 AS source_no, * FROM ({DECODED_NEWS})
        UNION ALL BY NAME SELECT 'polls' AS origin, 3 AS source_no, * FROM ({FIRST_SEEN_ARTICLES}))
    SELECT origin, ticker, timestamp, headline, summary, publisher, link
    FROM records WHERE {HAS_TICKER_AND_TIMESTAMP}
    QUALIFY row_number() OVER (
        PARTITION BY ticker, coalesce(link, ''), if(coalesce(link, '') = '', headline, '')
        ORDER BY timestamp, source_no, seq, pos) = 1"""

SETTLED_BARS = f"""
    SELECT ticker, bar_ts, session_date, polled_at, open, high, low, close, volume
    FROM price_bars WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_ts ORDER BY polled_at DESC, seq DESC) = 1"""

FIVE_MINUTE_BARS = f"""
    WITH periods AS (
        SELECT ticker, time_bucket(INTERVAL 5 MINUTE, bar_ts) AS period_start, count(*) AS bars,
               first(open ORDER BY bar_ts) AS open, max(high) AS high, min(low) AS low,
               last(close ORDER BY bar_ts) AS close, sum(volume) AS volume,
               last(session_date ORDER BY bar_ts) AS session_date
        FROM ({SETTLED_BARS}) GROUP BY ALL)
    SELECT periods.* EXCLUDE (session_date), {momentum("close", "prev_close")} AS momentum_pct
    FROM periods LEFT JOIN ({_SESSION_CLOSES}) USING (ticker, session_date)"""
