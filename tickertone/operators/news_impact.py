"""Price impact of scored news, and sentiment aggregates by time and publisher."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numbers import clamp
from tickertone.functions.sentiment import is_bearish, is_bullish
from tickertone.functions.signal import percent_change
from tickertone.functions.times import (
    MINUTE,
    event_sort_key,
    to_interval_string,
    to_micros,
    time_bucket_index,
    period_start,
    utc_date,
)
from tickertone.operators.asof import attach_prices
from tickertone.operators.ordered import cumulative_window
from tickertone.operators.quotes import filter_valid_prices
from tickertone.operators.records import create_constant_rows, filter_valid_events
from tickertone.operators.windows import DEFAULT_LATENESS, mean_score_agg
from tickertone.session import materialize

# Decay is computed in time buckets of this many half-lives, so weights cannot overflow a double.
_HALF_LIVES_PER_BUCKET = 48

# After this many full buckets a weight is below 1e-43, which is negligible at double precision.
_LOOKBACK_BUCKETS = 3

# Burst detection clamps event time between 1970 and this instant in 2255, so that the scaled
# value still fits in a timestamp.
_SPEED_UP, _LAST_MICROSECOND = 1000, 9 * 10**15


def compute_price_reaction(
    scored_news: DataFrame, quotes: DataFrame, horizon: timedelta = 5 * MINUTE
) -> DataFrame:
    """Add the price at each news timestamp, the price `horizon` later, and the percent change."""
    price_offsets = {"price_before": timedelta(0), "price_after": horizon}
    news_with_prices = attach_prices(
        filter_valid_events(scored_news), quotes, "timestamp", price_offsets
    )
    return news_with_prices.withColumn(
        "return_pct", percent_change(*map(F.col, price_offsets))
    )


def publisher_scorecard(reactions: DataFrame) -> DataFrame:
    """Aggregate headline counts, mean sentiment and hit rate per normalized publisher name.

    A hit is a bullish or bearish headline followed by a price move in the same direction.
    """
    normalized_publisher = F.nullif(F.lower(F.trim("publisher")), F.lit(""))
    compound = F.col("compound")
    direction_matches = F.signum("return_pct") == F.signum(compound)
    hit = F.when(
        is_bullish(compound) | is_bearish(compound), direction_matches.cast("int")
    )
    return reactions.groupBy(
        F.coalesce(normalized_publisher, F.lit("unknown")).alias("publisher")
    ).agg(
        F.count("*").alias("headlines"),
        F.count_distinct("ticker").alias("tickers"),
        mean_score_agg("compound").alias("avg_sentiment"),
        F.count(hit).alias("calls"),
        F.avg(hit).alias("hit_rate"),
    )


def compute_lead_lag_correlations(
    scored_news: DataFrame, quotes: DataFrame, max_lag_minutes: int = 10
) -> DataFrame:
    """For each lag, correlate per-minute sentiment with the return that many minutes later."""
    minute = time_bucket_index("timestamp", MINUTE).alias("minute")
    closes = (
        filter_valid_prices(quotes)
        .withColumn("turn", event_sort_key())
        .groupBy("ticker", minute)
        .agg(F.max_by("close", "turn").alias("close"))
    )
    previous_closes = closes.select(
        "ticker",
        (F.col("minute") + 1).alias("minute"),
        F.col("close").alias("previous"),
    )
    returns = closes.join(previous_closes, ["ticker", "minute"]).withColumn(
        "move", (F.col("close") - F.col("previous")) / F.col("previous")
    )
    lags = F.explode(F.sequence(F.lit(-max_lag_minutes), F.lit(max_lag_minutes)))
    pairs = (
        filter_valid_events(scored_news)
        .groupBy("ticker", minute)
        .agg(mean_score_agg("compound").alias("tone"))
        .withColumn("lag_minutes", lags)
        .withColumn("minute", F.col("minute") + F.col("lag_minutes"))
        .join(returns, ["ticker", "minute"])
    )
    all_lags = create_constant_rows(quotes.sparkSession, lags.alias("lag_minutes"))
    return (
        pairs.unionByName(all_lags, allowMissingColumns=True)
        .groupBy("lag_minutes")
        .agg(
            F.count("move").alias("pairs"),
            _safe_correlation("tone", "move").alias("correlation"),
        )
    )


def _safe_correlation(left: str, right: str) -> Column:
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        has_variance & (stddev_product > 0),
        clamp(F.covar_pop(left, right) / stddev_product, 1.0),
    )


def daily_summary(quotes: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Summarize valid close prices and news sentiment per ticker and UTC day."""
    closes = filter_valid_prices(quotes).select(
        "ticker", "timestamp", "close", event_sort_key().alias("turn")
    )
    scores = filter_valid_events(scored_news).select("ticker", "timestamp", "compound")
    return (
        closes.unionByName(scores, allowMissingColumns=True)
        .groupBy("ticker", utc_date("timestamp").alias("day"))
        .agg(
            F.count("close").alias("quote_count"),
            F.min_by("close", "turn").alias("first_close"),
            F.max_by("close", "turn").alias("last_close"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.count("compound").alias("news_count"),
            *sentiment_count_aggs(),
            mean_score_agg("compound").alias("avg_sentiment"),
        )
    )


def sentiment_count_aggs() -> list[Column]:
    """Return aggregate expressions that count the bullish and bearish `compound` scores."""
    compound = F.col("compound")
    return [
        F.count_if(is_bullish(compound)).alias("bullish"),
        F.count_if(is_bearish(compound)).alias("bearish"),
    ]


def detect_news_bursts(
    scored_news: DataFrame,
    gap: timedelta = 2 * MINUTE,
    min_records: int = 3,
    lateness: timedelta = DEFAULT_LATENESS,
) -> DataFrame:
    """Find per-ticker sessions of at least `min_records` records, each within `gap` of the last.

    In streaming, a session is final once any record is `gap` plus `lateness` past its last record.
    Watermarks have millisecond precision, so event time is scaled by 1000 to resolve microseconds.
    """
    clamped_micros = F.greatest(
        F.least(F.unix_micros("timestamp"), F.lit(_LAST_MICROSECOND)), F.lit(1)
    )
    scaled_time = F.timestamp_micros(clamped_micros * _SPEED_UP)
    return (
        filter_valid_events(scored_news)
        .withColumn("clock", scaled_time)
        .withWatermark("clock", to_interval_string(lateness * _SPEED_UP))
        .groupBy(
            "ticker", F.session_window("clock", to_interval_string(gap * _SPEED_UP))
        )
        .agg(
            F.min("timestamp").alias("burst_start"),
            F.max("timestamp").alias("burst_end"),
            F.count("*").alias("news_count"),
            *sentiment_count_aggs(),
        )
        .filter(F.col("news_count") >= min_records)
        .drop("session_window")
    )


def decayed_sentiment(
    scored_news: DataFrame, half_life: timedelta = 30 * MINUTE
) -> DataFrame:
    """Compute the exponentially weighted mean of all scores so far, per ticker and minute with news.

    Within a time bucket, newer minutes are scaled up instead of decaying older ones, which reduces
    the calculation to a running sum. Each bucket's totals carry over into the following buckets.
    """
    bucket_duration = _HALF_LIVES_PER_BUCKET * half_life
    offset_micros = F.pmod(
        F.unix_micros("minute_start"), F.lit(to_micros(bucket_duration))
    )
    growth_factor = F.pow(2.0, offset_micros / to_micros(half_life))
    minute_totals = materialize(
        filter_valid_events(scored_news)
        .groupBy("ticker", period_start("timestamp", MINUTE).alias("minute_start"))
        .agg(F.count("compound").alias("weight"), F.sum("compound").alias("tone"))
        .withColumn("era", time_bucket_index("minute_start", bucket_duration))
        .withColumns({name: F.col(name) * growth_factor for name in ("weight", "tone")})
    )
    decay_factor = F.pow(0.5, F.col("ahead") * _HALF_LIVES_PER_BUCKET)
    carryover_rows = (
        minute_totals.groupBy("ticker", "era")
        .agg(F.sum("weight").alias("weight"), F.sum("tone").alias("tone"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(_LOOKBACK_BUCKETS))))
        .withColumns({name: F.col(name) * decay_factor for name in ("weight", "tone")})
        .withColumn("era", F.col("era") + F.col("ahead"))
    )
    running_window = cumulative_window(
        ["ticker", "era"], [F.asc_nulls_first("minute_start")]
    )
    total_weight = F.sum("weight").over(running_window)
    weighted_sum = F.sum("tone").over(running_window)
    return (
        minute_totals.unionByName(carryover_rows, allowMissingColumns=True)
        .select(
            "ticker",
            "minute_start",
            (total_weight / growth_factor).alias("weight"),
            F.try_divide(weighted_sum, total_weight).alias("sentiment"),
        )
        .dropna(subset="minute_start")
    )
