"""SQL fragments shared by the DuckDB reference queries."""

WHITESPACE_PATTERN = r"[\s\x0b\x85\p{Z}]+"

HAS_TICKER_AND_TIMESTAMP = "ticker IS NOT NULL AND timestamp IS NOT NULL"

SIGNAL_FIELDS = """
    ticker, window_start, window_end, avg_sentiment, last_close, avg_momentum_pct, signal"""

SCALED_MOMENTUM = "greatest(least(avg_momentum_pct / 5e0, 1e0), -1e0)"

DIRECTION = """
    CASE WHEN signal IN ('Bullish', 'Strong Bullish') THEN 1
         WHEN signal IN ('Bearish', 'Strong Bearish') THEN -1 END"""

CURRENT_SIGNALS = """
    SELECT * FROM signal_history
    QUALIFY row_number() OVER (PARTITION BY ticker, window_start ORDER BY seq DESC) = 1"""

VALID_LABELS = """
    SELECT * FROM headline_labels
    WHERE headline IS NOT NULL AND label IN ('bullish', 'bearish', 'neutral')"""


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of `timestamp`."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def mean_compound(column: str = "compound") -> str:
    """Return SQL for the mean of four-decimal scores, summed in fixed point to avoid rounding error."""
    return f"sum(round({column} * 1e4)) / (count({column}) * 1e4)"


def composite_score(sentiment: str = "avg_sentiment") -> str:
    """Return SQL for the composite score of `sentiment` and `avg_momentum_pct`."""
    return f"""
        CASE WHEN NOT isnan({sentiment}) AND NOT isnan(avg_momentum_pct)
             THEN 0.6e0 * {sentiment} + 0.4e0 * {SCALED_MOMENTUM} END"""


def signal_label(sentiment: str = "avg_sentiment") -> str:
    """Return SQL for the signal label derived from `sentiment` and `avg_momentum_pct`."""
    score = composite_score(sentiment)
    return f"""
        CASE WHEN {score} >= 0.35e0 THEN 'Strong Bullish' WHEN {score} >= 0.1e0 THEN 'Bullish'
             WHEN {score} <= -0.35e0 THEN 'Strong Bearish' WHEN {score} <= -0.1e0 THEN 'Bearish'
             ELSE 'Mixed / Neutral' END"""


def momentum(close: str, prev_close: str) -> str:
    """Return SQL for the percent change from `prev_close` to `close`, or 0 if it is undefined."""
    return f"coalesce(({close} - {prev_close}) / nullif({prev_close}, 0) * 100, 0e0)"


def price_at(ticker: str, timestamp: str) -> str:
    """Return SQL for the last valid close of `ticker` in the five minutes before `timestamp`."""
    return f"""(
        SELECT arg_max(q.close, (q.timestamp, q.seq)) FROM market_quotes q
        WHERE q.ticker = {ticker} AND isfinite(q.close) AND q.close > 0
          AND q.timestamp >= {timestamp} - INTERVAL 5 MINUTE AND q.timestamp < {timestamp})"""
