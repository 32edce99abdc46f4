"""Combine news sentiment and price momentum into signals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import with_pushdown_barrier
from tickertone.functions.signal import SignalFormula
from tickertone.functions.times import utc_date
from tickertone.operators.windows import (
    SlidingWindows,
    union_feed_measures,
    mean_momentum,
    mean_sentiment,
    build_news_measures,
    build_quote_measures,
    compute_tumbling_totals,
    compute_window_totals,
)
from tickertone.schemas import SIGNAL_SCHEMA


def compute_signals(
    quotes: DataFrame,
    scored_news: DataFrame,
    windows: SlidingWindows = SlidingWindows(),
    formula: SignalFormula = SignalFormula(),
) -> DataFrame:
    """Compute a signal for each ticker and window with both quotes and `compound`-scored news."""
    return totals_to_signals(
        compute_window_totals(build_feed_measures(quotes, scored_news), windows),
        formula,
    )


def build_feed_measures(quotes: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Build and union the quote and news measures used to compute signals."""
    return union_feed_measures(
        build_quote_measures(quotes), build_news_measures(scored_news, "compound")
    )


def has_both_feeds() -> Column:
    """Return a predicate matching window totals that include both news and quotes."""
    return F.col("news_count").isNotNull() & F.col("quote_count").isNotNull()


def with_signal(totals: DataFrame, formula: SignalFormula) -> DataFrame:
    """Add mean sentiment and momentum to `totals`, plus `signal` where both feeds are present."""
    means = {"avg_sentiment": mean_sentiment(), "avg_momentum_pct": mean_momentum()}
    signal = F.when(has_both_feeds(), formula.signal(*map(F.col, means)))
    return totals.withColumns(means).withColumn("signal", signal)


def totals_to_signals(totals: DataFrame, formula: SignalFormula) -> DataFrame:
    """Convert window totals to signal records, dropping windows that lack either feed."""
    return with_signal(totals.filter(has_both_feeds()), formula).select(
        SIGNAL_SCHEMA.names
    )


def compute_tumbling_signals(
    quotes: DataFrame,
    scored_news: DataFrame,
    window_minutes: Sequence[int],
    formula: SignalFormula = SignalFormula(),
) -> DataFrame:
    """Compute signals over tumbling windows of each length in `window_minutes`, in one pass."""
    totals = compute_tumbling_totals(
        build_feed_measures(quotes, scored_news), window_minutes
    ).filter(has_both_feeds())
    return with_signal(totals, formula).select("window_minutes", *SIGNAL_SCHEMA.names)


def find_changed_signals(
    quotes: DataFrame,
    scored_news: DataFrame,
    windows: SlidingWindows = SlidingWindows(),
    formula: SignalFormula = SignalFormula(),
) -> DataFrame:
    """Return windows whose signal differs between the `old` and `new` news score columns."""
    score_cols = ("old", "new")
    measures = union_feed_measures(
        build_quote_measures(quotes), build_news_measures(scored_news, *score_cols)
    )
    means = {
        f"{score_col}_sentiment": mean_sentiment(score_col) for score_col in score_cols
    }
    old, new = [
        formula.signal(F.col(mean_col), F.col("momentum")) for mean_col in means
    ]
    return (
        compute_window_totals(measures, windows)
        .filter(has_both_feeds())
        .select(
            "ticker",
            "window_start",
            with_pushdown_barrier(**means, momentum=mean_momentum()),
        )
        .select(
            "ticker",
            "window_start",
            *means,
            with_pushdown_barrier(old_signal=old, new_signal=new),
        )
        .filter(F.col("old_signal") != F.col("new_signal"))
    )


def fusion_coverage(
    quotes: DataFrame, news: DataFrame, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Count windows with both feeds, only news or only quotes, per ticker and day."""
    totals = compute_window_totals(
        union_feed_measures(build_quote_measures(quotes), build_news_measures(news)),
        windows,
    )
    return totals.groupBy("ticker", utc_date("window_start").alias("day")).agg(
        F.count_if(has_both_feeds()).alias("fused"),
        F.count_if(F.col("quote_count").isNull()).alias("news_only"),
        F.count_if(F.col("news_count").isNull()).alias("quotes_only"),
    )
