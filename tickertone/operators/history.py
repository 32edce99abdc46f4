"""Queries over the signal history. It is append-only, so a window may have multiple versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numbers import is_finite
from tickertone.functions.sentiment import is_bearish, is_bullish
from tickertone.functions.signal import SignalFormula, direction
from tickertone.functions.times import (
    MINUTE,
    micros_between,
    shift,
    utc_date,
    floor_div_duration,
)
from tickertone.operators.keyed import last_per_key
from tickertone.operators.ordered import find_runs
from tickertone.operators.windows import SlidingWindows
from tickertone.schemas import SIGNAL_SCHEMA

SIGNAL_KEY = ["ticker", "window_start"]

# Signals are published in this order so that consumers do not mistake any for a stale revision.
CHRONOLOGICAL_ORDER = ["window_start", "ticker"]


def current_signals(history: DataFrame) -> DataFrame:
    """Return the latest version of the signal for each ticker and window."""
    return last_per_key(history, SIGNAL_KEY, ["seq"])


def get_latest_per_ticker(history: DataFrame) -> DataFrame:
    """Return the latest version of each ticker's most recent window."""
    return last_per_key(history, ["ticker"], ["window_start", "seq"])


def with_window_date(signals: DataFrame) -> DataFrame:
    """Add the partition column `window_date`, the UTC date of `window_start`."""
    return signals.withColumn("window_date", utc_date("window_start"))


def filter_finite_signals(signals: DataFrame) -> DataFrame:
    """Keep signals whose sentiment and momentum are both finite."""
    return signals.filter(is_finite("avg_sentiment") & is_finite("avg_momentum_pct"))


def with_score(signals: DataFrame, formula: SignalFormula) -> DataFrame:
    """Add the composite `score` of each row's sentiment and momentum."""
    score = formula.score(F.col("avg_sentiment"), F.col("avg_momentum_pct"))
    return signals.withColumn("score", score)


def summarize_revisions(published: DataFrame) -> DataFrame:
    """Count label changes per ticker and window, and report when the label became final."""
    labels = published.select(*SIGNAL_KEY, "seq", "signal", "appended_at")
    runs = find_runs(
        labels, SIGNAL_KEY, ["seq"], lambda a, b: a["signal"] == b["signal"]
    )
    revision_stats = runs.groupBy(SIGNAL_KEY).agg(
        F.sum("length").alias("messages"),
        F.min("first").alias("opening"),
        F.max("first").alias("settling"),
        (F.count("*") - 1).alias("label_changes"),
    )
    return revision_stats.select(
        *SIGNAL_KEY,
        "messages",
        F.col("opening.signal").alias("first_signal"),
        F.col("settling.signal").alias("last_signal"),
        "label_changes",
        F.col("opening.appended_at").alias("first_published_at"),
        F.col("settling.appended_at").alias("settled_at"),
    )


def compute_staleness(history: DataFrame) -> DataFrame:
    """Return each ticker's latest signal and its lag, in whole minutes, behind the latest overall."""
    max_window_start = history.agg(F.max("window_start")).scalar()
    latest_signals = get_latest_per_ticker(history).withColumn(
        "_behind", micros_between("window_start", max_window_start)
    )
    minutes_behind = floor_div_duration(F.col("_behind"), MINUTE).alias(
        "minutes_behind"
    )
    return latest_signals.select(*SIGNAL_SCHEMA.names, minutes_behind)


def find_mislabelled(
    history: DataFrame, formula: SignalFormula = SignalFormula()
) -> DataFrame:
    """Find stored rows, including superseded versions, whose label does not match `formula`."""
    expected = formula.classify(F.col("score")).alias("expected_signal")
    return (
        with_score(history, formula)
        .select("seq", *SIGNAL_KEY, "signal", "score", expected)
        .filter(F.col("signal") != F.col("expected_signal"))
        .distinct()
    )


def find_episodes(
    signals: DataFrame, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Find runs of consecutive windows with the same label in each ticker's current `signals`."""

    def is_same_episode(previous: Column, current: Column) -> Column:
        is_adjacent = current["window_start"] == shift(
            previous["window_start"], windows.slide
        )
        return is_adjacent & (current["signal"] == previous["signal"])

    window_signals = signals.select(*SIGNAL_KEY, "window_end", "signal", "last_close")
    return find_runs(
        window_signals, ["ticker"], ["window_start"], is_same_episode
    ).select(
        "ticker",
        F.col("first.window_start").alias("episode_start"),
        F.col("last.window_end").alias("episode_end"),
        "first.signal",
        F.col("length").alias("windows"),
        F.col("first.last_close").alias("first_close"),
        F.col("last.last_close").alias("final_close"),
    )


def transitions(
    signals: DataFrame, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Compute label transition counts and shares between adjacent windows of current `signals`."""
    from_signals = signals.select(
        "ticker",
        shift("window_start", windows.slide).alias("window_start"),
        F.col("signal").alias("from_signal"),
    )
    to_signals = signals.select(*SIGNAL_KEY, F.col("signal").alias("to_signal"))
    counts = (
        from_signals.join(to_signals, SIGNAL_KEY)
        .groupBy("from_signal", "to_signal")
        .agg(F.count("*").alias("transitions"))
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_signal"))
    return counts.withColumn("share", F.col("transitions") / outgoing_total)


def breadth(
    signals: DataFrame, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Compute each window's bullish and bearish ticker counts, market breadth and net change."""
    side = direction(F.col("signal"))
    net = F.col("bullish") - F.col("bearish")
    counts = signals.groupBy("window_start").agg(
        F.count("*").alias("tickers"),
        F.count_if(side > 0).alias("bullish"),
        F.count_if(side < 0).alias("bearish"),
    )
    previous = counts.select(
        shift("window_start", windows.slide).alias("window_start"),
        net.alias("previous_net"),
    )
    return counts.join(previous, "window_start", "left").select(
        *counts.columns,
        (net / F.col("tickers")).alias("breadth"),
        (net - F.col("previous_net")).alias("net_change"),
    )


def rank_strongest_signals(
    signals: DataFrame, top_n: int, formula: SignalFormula = SignalFormula()
) -> DataFrame:
    """Return the `top_n` most bullish and `top_n` most bearish tickers in each window.

    Spark applies the limit in each task before the shuffle, so large windows shuffle few rows.
    """
    strength = F.abs("score")
    rank_window = Window.partitionBy("window_start", "side").orderBy(
        strength.desc(), "ticker"
    )
    return (
        with_score(filter_finite_signals(signals), formula)
        .filter(strength >= formula.cutoff)
        .withColumn("side", F.when(F.col("score") > 0, "bullish").otherwise("bearish"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("window_start", "side", "place", "ticker", "score")
    )


def compute_divergence(signals: DataFrame) -> DataFrame:
    """Count windows per ticker and day where non-neutral sentiment opposes price momentum."""
    sentiment = F.col("avg_sentiment")
    momentum = F.col("avg_momentum_pct")
    is_bullish_falling = is_bullish(sentiment) & (momentum < 0)
    is_bearish_rising = is_bearish(sentiment) & (momentum > 0)
    return (
        filter_finite_signals(signals)
        .groupBy("ticker", utc_date("window_start").alias("day"))
        .agg(
            F.count("*").alias("windows"),
            F.count_if(is_bullish_falling).alias("good_news_falling"),
            F.count_if(is_bearish_rising).alias("bad_news_rising"),
            F.min(
                F.when(is_bullish_falling | is_bearish_rising, F.col("window_start"))
            ).alias("first_divergence"),
        )
    )
