"""DuckDB SQL equivalents of the jobs in `signals`, using two aggregations and a join."""

from tickertone.plans.common_sql import (
    HAS_TICKER_AND_TIMESTAMP,
    mean_compound,
    signal_label,
    utc_date,
)
from tickertone.plans.ingest_sql import FIRST_SEEN_ARTICLES, POLLED_QUOTES
from tickertone.plans.scoring_sql import SCORED_NEWS, build_scored_news_query


def build_windowed_query(
    source_query: str, window_minutes: int = 5, slide_minutes: int = 1
) -> str:
    """Build SQL that expands each source record into one row per window containing it."""
    return f"""
        SELECT *, window_start + to_minutes({window_minutes}) AS window_end FROM (
            SELECT *, time_bucket(to_minutes({slide_minutes}), timestamp)
                          - to_minutes(unnest(range(0, {window_minutes}, {slide_minutes}))) AS window_start
            FROM ({source_query}) WHERE {HAS_TICKER_AND_TIMESTAMP})"""


def build_sentiment_windows_query(
    scored_news_query: str, window_minutes: int = 5, slide_minutes: int = 1
) -> str:
    """Build SQL for the news count and mean sentiment per ticker and window."""
    return f"""
        SELECT ticker, window_start, window_end, count(*) AS news_count,
               {mean_compound()} AS avg_sentiment
        FROM ({build_windowed_query(scored_news_query, window_minutes, slide_minutes)}) GROUP BY ALL"""


def build_quote_windows_query(
    quotes_query: str, window_minutes: int = 5, slide_minutes: int = 1
) -> str:
    """Build SQL for the quote count, last close and mean momentum per ticker and window."""
    return f"""
        SELECT ticker, window_start, window_end, count(*) AS quote_count,
               last(close ORDER BY timestamp, seq) AS last_close,
               avg(momentum_pct) AS avg_momentum_pct
        FROM ({build_windowed_query(quotes_query, window_minutes, slide_minutes)}) GROUP BY ALL"""


def build_signals_query(
    quotes_query: str,
    scored_news_query: str,
    window_minutes: int = 5,
    slide_minutes: int = 1,
) -> str:
    """Build SQL that joins sentiment and quote aggregates into a signal per ticker and window."""
    return f"""
        SELECT ticker, window_start, window_end, avg_sentiment, last_close, avg_momentum_pct,
               {signal_label()} AS signal
        FROM ({build_sentiment_windows_query(scored_news_query, window_minutes, slide_minutes)})
        JOIN ({build_quote_windows_query(quotes_query, window_minutes, slide_minutes)}) USING (ticker, window_start, window_end)"""


_QUOTES = "FROM market_quotes"

MARKET_SIGNALS = build_signals_query(_QUOTES, SCORED_NEWS)

POLLED_SIGNALS = build_signals_query(
    f"SELECT 0 AS seq, * FROM ({POLLED_QUOTES})",
    build_scored_news_query(
        f"SELECT * REPLACE (row_number() OVER () AS seq) FROM ({FIRST_SEEN_ARTICLES})"
    ),
)

SENTIMENT_WINDOWS = build_sentiment_windows_query(SCORED_NEWS)

QUOTE_WINDOWS = build_quote_windows_query(_QUOTES)

FUSED_WINDOWS = f"""
    SELECT ticker, window_start, window_end, avg_sentiment, last_close, avg_momentum_pct,
           news_count, quote_count
    FROM ({SENTIMENT_WINDOWS}) JOIN ({QUOTE_WINDOWS}) USING (ticker, window_start, window_end)"""

FUSION_COVERAGE = f"""
    SELECT ticker, {utc_date("window_start")} AS day,
           count(*) FILTER (has_news AND has_quotes) AS fused,
           count(*) FILTER (has_quotes IS NULL) AS news_only,
           count(*) FILTER (has_news IS NULL) AS quotes_only
    FROM (SELECT DISTINCT ticker, window_start, true AS has_news
          FROM ({build_windowed_query("FROM market_news")}))
    FULL JOIN (SELECT DISTINCT ticker, window_start, true AS has_quotes FROM ({build_windowed_query(_QUOTES)}))
        USING (ticker, window_start)
    GROUP BY ALL"""

TUMBLING_SIGNALS = f"WITH scored AS MATERIALIZED ({SCORED_NEWS}) " + " UNION ALL ".join(
    f"SELECT {window_minutes} AS window_minutes, * "
    f"FROM ({build_signals_query(_QUOTES, 'FROM scored', window_minutes, window_minutes)})"
    for window_minutes in (15, 60, 1440)
)

PHRASE_SIGNAL_CHANGES = f"""
    SELECT ticker, window_start, plain.avg_sentiment AS old_sentiment,
           phrased.avg_sentiment AS new_sentiment, plain.signal AS old_signal,
           phrased.signal AS new_signal
    FROM ({MARKET_SIGNALS}) plain
    JOIN ({build_signals_query(_QUOTES, build_scored_news_query("FROM market_news", phrases=True))}) phrased
        USING (ticker, window_start)
    WHERE plain.signal <> phrased.signal"""
