"""Data quality checks for the price feed: invalid quotes, momentum mismatches, gaps, stale bars."""

from datetime import timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numbers import is_finite
from tickertone.functions.signal import momentum
from tickertone.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    time_bucket_index,
    shift,
)
from tickertone.operators.asof import asof_join
from tickertone.operators.ordered import find_runs
from tickertone.operators.quotes import BAR_VALUE_COLUMNS, POLL_KEY, is_complete
from tickertone.operators.records import filter_valid_events
from tickertone.schemas import EVENT_SCHEMA, OHLC_SCHEMA


def find_duplicate_keys(quotes: DataFrame) -> DataFrame:
    """Return each duplicated (ticker, timestamp) key with its lowest `seq` as `first_seq`."""
    return (
        filter_valid_events(quotes)
        .groupBy(EVENT_SCHEMA.names)
        .agg(F.min("seq").alias("first_seq"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )


def with_rule_violations(quotes: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add a `rules` column listing the rules each quote violates, or null if there are none.

    `duplicate_keys` is the output of `find_duplicate_keys`.
    """
    low, high = F.col("low"), F.col("high")
    has_finite_prices = reduce(and_, map(is_finite, OHLC_SCHEMA.names))
    violations = {
        "missing_key": F.col("ticker").isNull() | F.col("timestamp").isNull(),
        "missing_value": ~(
            has_finite_prices & F.col("volume").isNotNull() & is_finite("momentum_pct")
        ),
        "non_positive_price": reduce(
            or_, [is_finite(p) & (F.col(p) <= 0) for p in OHLC_SCHEMA.names]
        ),
        "negative_volume": F.col("volume") < 0,
        "outside_range": has_finite_prices
        & ~(F.col("open").between(low, high) & F.col("close").between(low, high)),
        "repeated_key": F.col("seq") > F.col("first_seq"),
    }
    rule_names = F.concat_ws(
        ",", *[F.when(is_violated, rule) for rule, is_violated in violations.items()]
    )
    rules = F.when(reduce(or_, violations.values()), F.split(rule_names, ","))
    return quotes.join(duplicate_keys, EVENT_SCHEMA.names, "left").select(
        *quotes.columns, rules.alias("rules")
    )


def find_momentum_mismatches(
    quotes: DataFrame,
    previous_closes: DataFrame,
    max_age: timedelta = 12 * HOUR,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Find quotes whose momentum differs from that recomputed from the as-of previous close."""
    valid_quotes = filter_valid_events(quotes).filter(is_finite("close"))
    lookups = previous_closes.select(
        "ticker", F.col("fetched_at").alias("timestamp"), "seq", "prev_close"
    )
    joined = asof_join(
        valid_quotes.select("seq", *EVENT_SCHEMA.names, "close", "momentum_pct"),
        lookups,
        "lookup",
        max_age,
    )
    actual = F.col("momentum_pct")
    expected = momentum(F.col("close"), F.col("lookup.prev_close"))
    is_match = (actual == expected) | (F.abs(actual - expected) <= tolerance)
    return joined.filter(actual.isNull() | ~is_match).select(
        "seq",
        *EVENT_SCHEMA.names,
        actual,
        "lookup.prev_close",
        expected.alias("expected_pct")
    )


def watchlist_coverage(
    watchlist: DataFrame, bars: DataFrame, news_polls: DataFrame
) -> DataFrame:
    """Count the polls for each watched or polled ticker.

    `misspelt` flags unwatched tickers that match a watched one after trimming and uppercasing.
    """
    bar_polls = bars.groupBy(*POLL_KEY).agg(F.max(is_complete()).alias("usable"))
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            watchlist.select("ticker", F.lit(True).alias("listed")),
            bar_polls.select("ticker", "usable"),
            news_polls.select("ticker", F.lit(True).alias("article_poll")),
        ],
    )
    coverage = combined.groupBy("ticker").agg(
        (F.count("listed") > 0).alias("watched"),
        F.count("usable").alias("bar_polls"),
        F.count_if("usable").alias("usable_polls"),
        F.count("article_poll").alias("article_polls"),
    )
    normalized_ticker_window = Window.partitionBy(F.upper(F.trim("ticker")))
    return coverage.withColumn(
        "misspelt", ~F.col("watched") & F.max("watched").over(normalized_ticker_window)
    )


def find_feed_gaps(
    quotes: DataFrame, min_gap: timedelta = 2 * MINUTE, max_gap: timedelta = 4 * HOUR
) -> DataFrame:
    """Find gaps between a ticker's quotes that are longer than `min_gap` and at most `max_gap`.

    No such gap fits inside a period of length `min_gap`, so each period is reduced to its first and
    last timestamp. Periods are then compared within larger time buckets that overlap by `max_gap`.
    """
    periods = (
        filter_valid_events(quotes)
        .groupBy("ticker", time_bucket_index("timestamp", min_gap).alias("period"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    bucket_size = 6 * max_gap
    bucket = time_bucket_index("first", bucket_size)
    last_bucket = time_bucket_index(shift("last", max_gap), bucket_size)
    bucket_window = Window.partitionBy("ticker", "stretch").orderBy("period")
    gap_micros = micros_between("gap_start", "first")
    return (
        periods.withColumn("stretch", F.explode(F.sequence(bucket, last_bucket)))
        .withColumn("gap_start", F.lag("last").over(bucket_window))
        .filter(
            (F.col("stretch") == bucket)
            & (gap_micros > to_micros(min_gap))
            & (gap_micros <= to_micros(max_gap))
        )
        .select("ticker", "gap_start", F.col("first").alias("gap_end"))
        .withColumn("gap_seconds", micros_between("gap_start", "gap_end") / 1e6)
    )


def find_stale_runs(
    quotes: DataFrame, min_duration: timedelta = 2 * MINUTE
) -> DataFrame:
    """Find runs of at least `min_duration` in which a ticker's OHLCV values did not change."""

    def is_unchanged(previous: Column, current: Column) -> Column:
        return reduce(
            and_,
            [previous[name].eqNullSafe(current[name]) for name in BAR_VALUE_COLUMNS],
        )

    bars = filter_valid_events(quotes).select(
        *EVENT_SCHEMA.names, "seq", *BAR_VALUE_COLUMNS
    )
    meets_min_duration = micros_between(
        "first.timestamp", "last.timestamp"
    ) >= to_micros(min_duration)
    return find_runs(
        bars, ["ticker"], ["timestamp", "seq"], is_unchanged, meets_min_duration
    ).select(
        F.col("first.seq").alias("first_seq"),
        "ticker",
        F.col("first.timestamp").alias("run_start"),
        F.col("last.timestamp").alias("run_end"),
        F.col("length").alias("quote_count"),
        "first.close",
    )
