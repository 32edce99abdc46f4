"""Approximate profiling of the archives using bounded memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numbers import is_finite
from tickertone.functions.signal import SignalFormula
from tickertone.functions.times import utc_date

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_story_counts(news: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count records and estimate distinct links per ticker, per publisher, per UTC day and overall.

    A theta sketch is exact up to 2**`sketch_bits` links, and beyond that has a standard error of
    2**(-`sketch_bits`/2), under 1% by default.
    """
    dimensions = {
        "ticker": F.col("ticker"),
        "publisher": F.col("publisher"),
        "day": utc_date("timestamp").cast("string"),
        "all": F.lit("all"),
    }
    grouping_keys = [
        F.struct(F.lit(level).alias("level"), col.alias("name"))
        for level, col in dimensions.items()
    ]
    story_count = F.theta_sketch_estimate(F.theta_sketch_agg("link_hash", sketch_bits))
    return (
        news.filter(F.col("link") != "")
        .withColumn("link_hash", F.xxhash64("link"))
        .select("link_hash", F.inline(F.array(*grouping_keys)))
        .dropna(subset="name")
        .groupBy("level", "name")
        .agg(F.count("*").alias("records"), story_count.alias("stories"))
    )


def estimate_momentum_quantiles(
    quotes: DataFrame,
    formula: SignalFormula = SignalFormula(),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate momentum quantiles per ticker, with an exact count of the values `formula` clamps."""
    estimates = F.percentile_approx(
        "momentum_pct", list(QUANTILES.values()), int(1 / rank_error)
    )
    ticker_stats = (
        quotes.filter(F.col("ticker").isNotNull() & is_finite("momentum_pct"))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("quote_count"),
            F.count_if(F.abs("momentum_pct") > formula.full_momentum_pct).alias(
                "clamped"
            ),
            estimates.alias("estimates"),
        )
    )
    quantile_cols = {
        name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return ticker_stats.withColumns(quantile_cols).drop("estimates")
