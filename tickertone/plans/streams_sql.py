"""DuckDB SQL equivalents of the jobs in `streams`, run over all stored input."""

from tickertone.plans.common_sql import utc_date
from tickertone.plans.ingest_sql import ARTICLE_KEY, IS_WATCHED, LISTED_ARTICLES
from tickertone.plans.messages_sql import (
    DECODED_SIGNALS,
    STREAMED_NEWS,
    STREAMED_QUOTES,
)
from tickertone.plans.scoring_sql import build_scored_news_query
from tickertone.plans.signals_sql import (
    build_quote_windows_query,
    build_sentiment_windows_query,
    build_signals_query,
)

_FEED_CTES = f"""
    WITH quotes AS MATERIALIZED ({STREAMED_QUOTES}),
    news AS MATERIALIZED ({build_scored_news_query(STREAMED_NEWS)})"""

_SIGNALS = build_signals_query("FROM quotes", "FROM news")


def _watermark_passed(source: str) -> str:
    return f"(SELECT max(timestamp) FROM {source}) >= window_end + INTERVAL 2 MINUTE"


LATEST_REVISIONS = f"{_FEED_CTES} {_SIGNALS}"

_IS_FINAL = f"{_watermark_passed('quotes')} AND {_watermark_passed('news')}"

FINAL_SIGNALS = f"{_FEED_CTES} FROM ({_SIGNALS}) WHERE {_IS_FINAL}"

REVISED_AND_FINAL_SIGNALS = f"""
    {_FEED_CTES}, signals AS MATERIALIZED ({_SIGNALS})
    SELECT 'topic' AS sink, * FROM signals
    UNION ALL SELECT 'history', * FROM signals WHERE {_IS_FINAL}"""

_FIRST_HALF = "WHERE timestamp < (SELECT quantile_disc(timestamp, 0.5) FROM quotes)"

FINAL_SIGNALS_BY_RUN = f"""
    {_FEED_CTES}
    SELECT *, if({_watermark_passed(f"quotes {_FIRST_HALF}")}
                 AND {_watermark_passed(f"news {_FIRST_HALF}")}, 1, 2) AS run_no
    FROM ({_SIGNALS}) WHERE {_IS_FINAL}"""

DEDUPLICATED_NEWS = f"""
    SELECT seq, pos, ticker, polled_at AS timestamp, headline, summary, publisher, link
    FROM ({LISTED_ARTICLES}) WHERE {IS_WATCHED}
    QUALIFY coalesce(polled_at > INTERVAL 24 HOUR + lag(polled_at) OVER (
        PARTITION BY {ARTICLE_KEY} ORDER BY polled_at, seq, pos), true)"""

ARCHIVED_QUOTES = f"""
    SELECT DISTINCT * EXCLUDE (seq), {utc_date("timestamp")} AS quote_date
    FROM ({STREAMED_QUOTES})"""

FINAL_SENTIMENT_WINDOWS = f"""
    {_FEED_CTES} FROM ({build_sentiment_windows_query("FROM news")}) WHERE {_watermark_passed("news")}"""

LATEST_MESSAGE_PER_TICKER = f"""
    SELECT * FROM ({DECODED_SIGNALS})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY window_start DESC, seq DESC) = 1"""

LABEL_CHANGES = f"""
    WITH shown AS (
        SELECT * FROM ({DECODED_SIGNALS}) WHERE signal IS NOT NULL
        QUALIFY window_start = max(window_start) OVER (PARTITION BY ticker ORDER BY seq))
    SELECT seq, ticker, window_start,
           lag(signal) OVER (PARTITION BY ticker ORDER BY seq) AS previous_signal, signal
    FROM shown QUALIFY previous_signal <> signal"""

FINAL_BURSTS = f"""
    {_FEED_CTES},
    steps AS (
        SELECT *, timestamp > INTERVAL 2 MINUTE + lag(timestamp) OVER (
            PARTITION BY ticker ORDER BY timestamp) AS opens
        FROM news)
    SELECT ticker, min(timestamp) AS burst_start, max(timestamp) AS burst_end,
           count(*) AS news_count,
           count(*) FILTER (compound >= 0.15e0) AS bullish,
           count(*) FILTER (compound <= -0.15e0) AS bearish
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY timestamp) AS burst
          FROM steps)
    GROUP BY ticker, burst
    HAVING news_count >= 3 AND (SELECT max(timestamp) FROM news) >= burst_end + INTERVAL 4 MINUTE"""

PRICED_NEWS = f"""
    {_FEED_CTES}
    SELECT n.seq, n.ticker, n.timestamp, compound, q.timestamp AS quoted_at, close, momentum_pct
    FROM news n LEFT JOIN quotes q
        ON q.ticker = n.ticker
        AND q.timestamp BETWEEN n.timestamp - INTERVAL 5 MINUTE AND n.timestamp
    QUALIFY row_number() OVER (PARTITION BY n.seq ORDER BY q.timestamp DESC, q.seq DESC) = 1"""

FINAL_QUOTE_WINDOWS = f"""
    {_FEED_CTES} FROM ({build_quote_windows_query("FROM quotes")}) WHERE {_watermark_passed("quotes")}"""

PUBLISHED_HISTORY = f"""
    SELECT *, {utc_date("window_start")} AS window_date FROM ({DECODED_SIGNALS})"""

CAPTURED_MESSAGES = """
    SELECT 'quotes' AS topic, * FROM quote_messages
    UNION ALL SELECT 'news', * FROM news_messages
    UNION ALL SELECT 'signals', * FROM signal_messages"""
