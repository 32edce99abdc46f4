"""Skew-tolerant deduplication and lookup joins by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`.

    This uses an aggregation, so each task shuffles only one row per key regardless of input size.
    """
    return _select_per_key(df, keys, order_by, F.max)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _select_per_key(df, keys, order_by, F.min)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *value_cols)).alias("_row")
    )
    return selected.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per non-null key.

    Spark broadcasts `lookup_df` if it is small enough, and otherwise splits skewed partitions. Skew
    join optimization requires both sides to come directly from a shuffle, which is not the case
    for a table just aggregated by `keys`. Joining on a struct key forces that shuffle.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    keyed_lookup = lookup_df.select(F.struct(*keys).alias("_key"), *value_cols)
    return df.join(keyed_lookup, F.struct(*keys) == F.col("_key"), how).drop("_key")
