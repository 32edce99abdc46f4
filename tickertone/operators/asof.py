"""As-of joins that look up the latest record for a ticker at a given time.

Both sides are unioned and sorted by time instead of range-joined, so the cost stays linear even
for a ticker with many rows on both sides.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.times import (
    MINUTE,
    to_micros,
    time_bucket_index,
    period_start,
    shift,
)
from tickertone.operators.ordered import with_preceding_aggregate
from tickertone.operators.quotes import filter_valid_prices
from tickertone.operators.windows import (
    SlidingWindows,
    build_close_measures,
    compute_window_totals,
)

# How long a quote remains valid as the ticker's price.
MAX_PRICE_AGE = 5 * MINUTE

_PREFILTER_BUCKETS = 1 << 22


def asof_join(
    df: DataFrame,
    facts: DataFrame,
    output_col: str,
    tolerance: timedelta,
    time_col: str = "timestamp",
    inclusive: bool = True,
) -> DataFrame:
    """Add the struct `output_col`: the ticker's latest fact as of `time_col`, within `tolerance`.

    `facts` has `ticker`, `timestamp`, the tiebreaker `seq` and the value columns. A fact exactly at
    `time_col` matches only if `inclusive`. Tickers and timestamps must be non-null on both sides.
    """
    value_cols = [
        column
        for column in facts.columns
        if column not in ("ticker", "timestamp", "seq")
    ]
    right = facts.select(
        "ticker",
        F.col("timestamp").alias(time_col),
        F.lit(-1 if inclusive else 1).alias("_turn"),
        F.col("seq").alias("_copy"),
        F.struct("timestamp", "seq", *value_cols).alias("_fact"),
    )
    tiebreaker = F.col("seq") if "seq" in df.columns else F.xxhash64(*df.columns)
    left = df.withColumns({"_turn": F.lit(0), "_copy": tiebreaker})
    timeline = left.unionByName(right, allowMissingColumns=True)
    matched = with_preceding_aggregate(
        timeline, ["ticker"], [time_col, "_turn", "_copy"], F.max, "_fact", output_col
    )
    is_within_tolerance = F.col(output_col)["timestamp"] >= shift(time_col, -tolerance)
    return matched.filter(F.col("_turn") == 0).select(
        *df.columns, F.when(is_within_tolerance, F.col(output_col)).alias(output_col)
    )


def prefilter_facts(
    facts: DataFrame, lookups: DataFrame, time_col: str, tolerance: timedelta
) -> DataFrame:
    """Keep `facts` at most `tolerance` before a lookup for their ticker, allowing false positives.

    Tickers and time periods are hashed into a fixed number of buckets. This bounds the broadcast
    size, so the remaining facts are dropped at the scan without being shuffled.
    """

    def hash_bucket(timestamp: Column | str) -> Column:
        key_hash = F.xxhash64("ticker", time_bucket_index(timestamp, tolerance))
        return F.pmod(key_hash, F.lit(_PREFILTER_BUCKETS))

    lookup_buckets = lookups.select(
        F.explode(
            F.array(hash_bucket(time_col), hash_bucket(shift(time_col, -tolerance)))
        ).alias("_slot")
    )
    return facts.join(
        F.broadcast(lookup_buckets.distinct()),
        hash_bucket("timestamp") == F.col("_slot"),
        "semi",
    )


def attach_prices(
    events: DataFrame, quotes: DataFrame, time_col: str, delays: Mapping[str, timedelta]
) -> DataFrame:
    """Add a column per entry in `delays` with the ticker's price at `time_col` + delay, or null.

    The price at a given time is the last valid close strictly before it. `events` must be distinct.
    """
    offsets = F.lit([to_micros(delay) for delay in delays.values()]).cast(
        "array<bigint>"
    )
    lookups = events.select("*", F.explode(offsets).alias("_delay")).withColumn(
        "_asked_at", F.timestamp_micros(F.unix_micros(time_col) + F.col("_delay"))
    )
    closes = prefilter_facts(
        filter_valid_prices(quotes), lookups, "_asked_at", MAX_PRICE_AGE
    )
    is_unaligned = F.col("_asked_at") != period_start("_asked_at", MINUTE)
    if lookups.filter(is_unaligned).isEmpty():
        # Minute-aligned lookups need only a window's last close, so pre-aggregate before the shuffle.
        prices = compute_window_totals(
            build_close_measures(closes), SlidingWindows(MAX_PRICE_AGE, MINUTE)
        ).select(
            "ticker",
            F.col("window_end").alias("_asked_at"),
            F.col("last_close").alias("_price"),
        )
        priced_lookups = lookups.join(prices, ["ticker", "_asked_at"], "left")
    else:
        facts = closes.select("ticker", "timestamp", "seq", "close")
        matched = asof_join(lookups, facts, "_quote", MAX_PRICE_AGE, "_asked_at", False)
        priced_lookups = matched.withColumn("_price", F.col("_quote.close"))
    price_cols = [
        F.max(F.when(F.col("_delay") == to_micros(delay), F.col("_price"))).alias(name)
        for name, delay in delays.items()
    ]
    return priced_lookups.groupBy(*events.columns).agg(*price_cols)
