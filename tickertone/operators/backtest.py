"""Backtest historical signals against forward returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numbers import EPSILON, is_finite
from tickertone.functions.signal import SignalFormula, direction, percent_change
from tickertone.functions.times import MINUTE, utc_date
from tickertone.operators.asof import attach_prices
from tickertone.operators.history import filter_finite_signals
from tickertone.operators.ordered import (
    preceding_rows_window,
    compute_median_bounds,
    cumulative_window,
)
from tickertone.operators.records import create_constant_rows
from tickertone.session import materialize

HORIZON_MINUTES = (5, 15)


def forward_returns(signals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the entry price at window end and the return over each horizon to current `signals`."""
    events = signals.drop("seq", "last_close")
    horizons = {
        f"return_{minutes}m_pct": minutes * MINUTE for minutes in HORIZON_MINUTES
    }
    prices = attach_prices(
        events, quotes, "window_end", {"entry_price": 0 * MINUTE, **horizons}
    )
    entry_price = F.col("entry_price")
    return prices.withColumns(
        {name: percent_change(entry_price, F.col(name)) for name in horizons}
    )


def unpivot_horizons(returns: DataFrame) -> DataFrame:
    """Unpivot forward returns to one row per signal and `horizon_minutes`, with its `return_pct`."""
    horizons = [
        F.struct(
            F.lit(m).alias("horizon_minutes"),
            F.col(f"return_{m}m_pct").alias("return_pct"),
        )
        for m in HORIZON_MINUTES
    ]
    return returns.select("*", F.inline(F.array(*horizons)))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a report includes every group even when `df` is empty."""
    return df.unionByName(
        create_constant_rows(df.sparkSession), allowMissingColumns=True
    )


def hit_rates(returns: DataFrame) -> DataFrame:
    """Compute the mean return, exact median return and directional hit rate per label and horizon."""
    keys = ["signal", "horizon_minutes"]
    return_pct = F.col("return_pct")
    count = F.col("count")
    non_null_returns = unpivot_horizons(returns).filter(return_pct.isNotNull())
    histogram = materialize(non_null_returns.groupBy(*keys, return_pct).count())
    hit = (direction(F.col("signal")) * return_pct > 0).cast("int")
    summary = histogram.groupBy(keys).agg(
        F.sum(count).alias("signals"),
        (F.sum(return_pct * count) / F.sum(count)).alias("mean_return_pct"),
        (F.sum(hit * count) / F.sum(count)).alias("hit_rate"),
    )
    median = ((F.col("lower") + F.col("upper")) / 2).alias("median_return_pct")
    return summary.join(
        compute_median_bounds(histogram, keys, "return_pct"), keys
    ).select(*keys, "signals", "mean_return_pct", median, "hit_rate")


def strategy_results(returns: DataFrame) -> DataFrame:
    """Compute each ticker's total gain and max drawdown from trading every signal for five minutes.

    Cumulative gain is computed within each day, then combined across days using each day's total,
    high, low and max drawdown.
    """
    gain = direction(F.col("signal")) * F.col("return_5m_pct")
    trades = returns.filter(gain.isNotNull()).select(
        "ticker",
        utc_date("window_start").alias("day"),
        "window_start",
        gain.alias("gain"),
    )
    intraday_window = cumulative_window(["ticker", "day"], ["window_start"])
    daily_stats = (
        trades.withColumn("level", F.sum("gain").over(intraday_window))
        .withColumn("fall", F.max("level").over(intraday_window) - F.col("level"))
        .groupBy("ticker", "day")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(F.col("gain") > 0).alias("wins"),
            F.sum("gain").alias("gain"),
            F.max("level").alias("high"),
            F.min("level").alias("low"),
            F.max("fall").alias("fall"),
        )
    )
    prior_days_window = preceding_rows_window(["ticker"], ["day"])
    opening = F.col("opening")
    zero = F.lit(0.0)
    return (
        daily_stats.withColumn(
            "opening", F.coalesce(F.sum("gain").over(prior_days_window), zero)
        )
        .withColumn(
            "peak",
            F.greatest(F.max(opening + F.col("high")).over(prior_days_window), zero),
        )
        .withColumn("fall", F.greatest("fall", F.col("peak") - opening - F.col("low")))
        .groupBy("ticker")
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("wins").alias("wins"),
            F.sum("gain").alias("total_gain_pct"),
            F.max("fall").alias("max_drawdown_pct"),
        )
    )


def weight_sweep(
    returns: DataFrame,
    weights_pct: Sequence[int] = range(0, 101, 10),
    cutoffs_pct: Sequence[int] = (10, 35),
    formula: SignalFormula = SignalFormula(),
) -> DataFrame:
    """Backtest five-minute trades for every sentiment weight and cutoff in a single pass."""
    valid_returns = filter_finite_signals(returns).filter(is_finite("return_5m_pct"))
    weight = F.col("weight_pct") / 100
    momentum = formula.scaled_momentum(F.col("avg_momentum_pct"))
    score = weight * F.col("avg_sentiment") + (1 - weight) * momentum
    is_trade = F.abs(score) >= F.col("cutoff_pct") / 100 - EPSILON
    gain = F.when(is_trade, F.signum(score) * F.col("return_5m_pct"))
    return (
        append_null_row(valid_returns)
        .withColumn("weight_pct", F.explode(F.lit(list(weights_pct))))
        .withColumn("cutoff_pct", F.explode(F.lit(list(cutoffs_pct))))
        .groupBy("weight_pct", "cutoff_pct")
        .agg(
            F.count(gain).alias("trades"),
            F.avg((gain > 0).cast("int")).alias("hit_rate"),
            F.avg(gain).alias("mean_gain_pct"),
        )
    )
