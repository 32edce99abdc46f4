"""DuckDB reference queries for the jobs in `dashboard`."""

from tickertone.plans.common_sql import CURRENT_SIGNALS
from tickertone.plans.messages_sql import DECODED_SIGNALS


def _build_cards_query(signals_query: str) -> str:
    return f"""
    SELECT ticker, window_start, signal,
           CASE signal WHEN 'Strong Bullish' THEN '#0f9d58' WHEN 'Bullish' THEN '#66bb6a'
                       WHEN 'Bearish' THEN '#ef5350' WHEN 'Strong Bearish' THEN '#c62828'
                       ELSE '#9e9e9e' END AS color,
           {_format_if_finite("last_close", "$%.2f")} AS price_text,
           {_format_if_finite("avg_momentum_pct", "%+.2f%%")} AS momentum_text,
           {_format_if_finite("avg_sentiment", "%+.2f")} AS sentiment_text
    FROM ({signals_query})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY window_start DESC, seq DESC) = 1"""


def _format_if_finite(column: str, pattern: str) -> str:
    return f"if(isfinite({column}), printf('{pattern}', {column}), NULL)"


def _build_trend_points_query(signals_query: str) -> str:
    return f"""
    SELECT ticker,
           CAST(row_number() OVER (PARTITION BY ticker ORDER BY window_start, seq) AS INTEGER)
               AS point_no,
           seq, window_start, avg_sentiment, avg_momentum_pct
    FROM ({signals_query})"""


RECENT_SIGNALS = f"SELECT * FROM ({DECODED_SIGNALS}) ORDER BY seq DESC LIMIT 500"

CARDS = _build_cards_query(RECENT_SIGNALS)

TREND_POINTS = _build_trend_points_query(RECENT_SIGNALS)

NUMBERED_FEED = f"""
    SELECT CAST(row_number() OVER (ORDER BY window_start DESC, ticker, seq DESC) AS INTEGER)
               AS position, *
    FROM ({RECENT_SIGNALS})"""

HISTORY_CARDS = _build_cards_query("FROM signal_history")

HISTORY_TREND_POINTS = _build_trend_points_query(CURRENT_SIGNALS)
