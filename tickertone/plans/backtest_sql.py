"""DuckDB reference queries for the jobs in `backtest`."""

from tickertone.plans.common_sql import (
    CURRENT_SIGNALS,
    DIRECTION,
    SCALED_MOMENTUM,
    price_at,
)

FORWARD_RETURNS = f"""
    SELECT ticker, window_start, window_end, avg_sentiment, avg_momentum_pct, signal, entry_price,
           (after_5 - entry_price) / entry_price * 100 AS return_5m_pct,
           (after_15 - entry_price) / entry_price * 100 AS return_15m_pct
    FROM (SELECT *, {price_at("s.ticker", "window_end")} AS entry_price,
                 {price_at("s.ticker", "window_end + INTERVAL 5 MINUTE")} AS after_5,
                 {price_at("s.ticker", "window_end + INTERVAL 15 MINUTE")} AS after_15
          FROM ({CURRENT_SIGNALS}) s)"""

HIT_RATES = f"""
    SELECT signal, horizon_minutes, count(*) AS signals, avg(move) AS mean_return_pct,
           median(move) AS median_return_pct,
           avg(CAST({DIRECTION} * move > 0 AS INTEGER)) AS hit_rate
    FROM (SELECT signal, unnest([5, 15]) AS horizon_minutes,
                 unnest([return_5m_pct, return_15m_pct]) AS move
          FROM ({FORWARD_RETURNS}))
    WHERE move IS NOT NULL GROUP BY ALL"""

STRATEGY_RESULTS = f"""
    WITH trades AS (
        SELECT ticker, window_start, {DIRECTION} * return_5m_pct AS gain,
               sum(gain) OVER (PARTITION BY ticker ORDER BY window_start) AS running
        FROM ({FORWARD_RETURNS}) WHERE gain IS NOT NULL)
    SELECT ticker, count(*) AS trades, count(*) FILTER (gain > 0) AS wins,
           sum(gain) AS total_gain_pct, max(greatest(peak, 0) - running) AS max_drawdown_pct
    FROM (SELECT *, max(running) OVER (PARTITION BY ticker ORDER BY window_start) AS peak
          FROM trades)
    GROUP BY ticker"""

WEIGHT_SWEEP = f"""
    WITH grid AS (
        SELECT CAST(range AS INTEGER) AS weight_pct, unnest([10, 35]) AS cutoff_pct
        FROM range(0, 101, 10)),
    scored AS (
        SELECT *, weight / 100 * avg_sentiment + (1 - weight / 100) * {SCALED_MOMENTUM} AS score,
               if(score > 0, return_5m_pct, -return_5m_pct) AS gain
        FROM (SELECT *, unnest(range(0, 101, 10)) AS weight FROM ({FORWARD_RETURNS}))
        WHERE isfinite(avg_sentiment) AND isfinite(avg_momentum_pct) AND isfinite(return_5m_pct))
    SELECT weight_pct, cutoff_pct, count(gain) AS trades,
           avg(CAST(gain > 0 AS INTEGER)) AS hit_rate,
           avg(gain) AS mean_gain_pct
    FROM grid LEFT JOIN scored ON weight = weight_pct AND abs(score) >= cutoff_pct / 100 - 1e-9
    GROUP BY ALL"""
