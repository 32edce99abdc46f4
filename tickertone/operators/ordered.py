"""Skew-resistant ordered calculations that never put all rows of a hot key in one task.

A hot key is range-partitioned into consecutive slices, which are processed in parallel. Only one
or two summary rows per slice are combined to carry state across slice boundaries.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickertone.operators.keyed import lookup_join
from tickertone.schemas import TIME

# Keys with fewer rows than this session setting are never split.
MIN_SLICE_ROWS_SETTING = "spark.tickertone.minSliceRows"
MIN_SLICE_ROWS = 250_000

SLICES_PER_PARTITION = 8
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SlicedRows:
    """Result of splitting skewed keys into slices.

    `rows` has a `_slice` column that is non-decreasing in each key's sort order. `is_cut` is true
    for the keys that were split.
    """

    rows: DataFrame
    is_cut: Column


def slice_skewed_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SlicedRows | None:
    """Split keys that are too large for a shuffle partition, or return None if there are none.

    Slice boundaries come from a bounded sample and affect only load balance, never results.
    The `order_by` columns must be numeric or timestamps.
    """
    conf = df.sparkSession.conf
    max_slices = min(
        SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")), MAX_SLICES
    )
    row_count = df.count()
    rows_per_slice = max(
        int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
        row_count // max_slices,
    )
    if row_count <= rows_per_slice:
        return None

    key_hash = F.xxhash64(*keys)
    sort_cols = [
        F.unix_micros(c).alias(c) if df.schema[c].dataType == TIME else c
        for c in order_by
    ]
    position = F.struct(key_hash.alias("_hash"), *sort_cols)
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.select(position.alias("position")).sample(
        stride / rows_per_slice, seed=0
    )
    sorted_samples = sample.agg(F.sort_array(F.collect_list("position"))).first()[0]
    boundaries = [
        boundary.asDict()
        for _, key_samples in groupby(sorted_samples, key=lambda row: row["_hash"])
        for boundary in list(key_samples)[stride::stride]
    ]
    if not boundaries:
        return None

    # Binary search over the boundaries, with one projection per level so codegen covers all of it.
    sliced = df.withColumns({"_position": position, "_slice": F.lit(0)})
    node = F.col("_slice")
    level_type = ArrayType(sample.schema["position"].dataType)
    for bit in reversed(range(len(boundaries).bit_length())):
        level = F.from_json(
            F.lit(json.dumps(boundaries[(1 << bit) - 1 :: 2 << bit])), level_type
        )
        branch = F.when(F.get(level, node) <= F.col("_position"), 1).otherwise(0)
        sliced = sliced.withColumn("_slice", node * 2 + branch)
    return SlicedRows(
        sliced.drop("_position"),
        key_hash.isin(sorted({boundary["_hash"] for boundary in boundaries})),
    )


def preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows with the same key, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def cumulative_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all rows with the same key, up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the aggregate of `value_col` over the preceding rows with the same key.

    The result is null for each key's first row. `agg_func` must be able to merge its own partial
    results, like `F.max`, `F.min` and `F.sum`. `df` is read more than once, so materialize it if
    it is expensive to compute.
    """
    slices = slice_skewed_keys(df, keys, order_by)
    if slices is None:
        return df.withColumn(
            output_col, agg_func(value_col).over(preceding_rows_window(keys, order_by))
        )

    skewed_rows = slices.rows.filter(slices.is_cut)
    slice_aggs = skewed_rows.groupBy(*keys, "_slice").agg(
        agg_func(value_col).alias(value_col)
    )
    carryover_rows = slice_aggs.withColumns(
        {
            value_col: agg_func(value_col).over(
                preceding_rows_window(keys, ["_slice"])
            ),
            "_opener": F.lit(True),
        }
    )
    slice_window = preceding_rows_window(
        [*keys, "_slice"], [F.desc_nulls_last("_opener"), *order_by]
    )
    return (
        slices.rows.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_func(value_col).over(slice_window))
        .filter(F.col("_opener").isNull())
        .drop("_slice", "_opener")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_same_run: Callable[[Column, Column], Column],
    run_filter: Column | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive rows for which `is_same_run(previous, current)` holds.

    Returns the keys, each run's `first` and `last` rows as structs, and its `length`. `run_filter`
    is a predicate on those columns, applied as early as possible. `order_by` must have no ties.
    """
    run_filter = F.lit(True) if run_filter is None else run_filter
    row = F.struct(
        *order_by, *[name for name in df.columns if name not in (*keys, *order_by)]
    )
    slices = slice_skewed_keys(df, keys, order_by)
    if slices is None:
        runs = _merge_adjacent_runs(df, keys, order_by, row, row, F.lit(1), is_same_run)
        return runs.filter(run_filter).drop("at_edge")

    def is_same_run_across_slices(previous: Column, current: Column) -> Column:
        return (previous["_slice"] != current["_slice"]) & is_same_run(
            previous, current
        )

    row = row.withField("_slice", F.col("_slice"))
    partial_runs = _merge_adjacent_runs(
        slices.rows, [*keys, "_slice"], order_by, row, row, F.lit(1), is_same_run
    )
    # Only a slice's first and last runs can cross a boundary. Every other run gets its own
    # window partition.
    first = F.col("first")
    last = F.col("last")
    at_edge = F.col("at_edge")
    partial_runs = partial_runs.filter(at_edge | run_filter).withColumn(
        "_alone", F.when(~at_edge, first)
    )
    runs = _merge_adjacent_runs(
        partial_runs,
        [*keys, "_alone"],
        ["first"],
        first,
        last,
        F.col("length"),
        is_same_run_across_slices,
    )
    endpoint_cols = {
        name: F.col(name).dropFields("_slice") for name in ("first", "last")
    }
    return runs.filter(run_filter).withColumns(endpoint_cols).drop("_alone", "at_edge")


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    first: Column,
    last: Column,
    length: Column,
    is_same_run: Callable[[Column, Column], Column],
) -> DataFrame:
    """Merge adjacent `partial_runs` that satisfy `is_same_run`, using one shuffle and one sort."""
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = cumulative_window(keys, order_by)
    previous_row = F.col("_before")
    next_row = F.col("_after")
    running_length = F.col("_passed")
    is_run_start = previous_row.isNull() | ~is_same_run(previous_row, first)
    is_run_end = next_row.isNull() | ~is_same_run(last, next_row)
    run_start = F.struct(
        first.alias("first"),
        (running_length - length).alias("passed"),
        previous_row.isNull().alias("at_edge"),
    )
    window_cols = {
        "_before": F.lag(last).over(key_window),
        "_after": F.lead(first).over(key_window),
        "_passed": F.sum(length).over(running_window),
    }
    return (
        partial_runs.withColumns(window_cols)
        .filter(is_run_start | is_run_end)
        .withColumn(
            "_opening",
            F.when(is_run_start, run_start).otherwise(
                F.lag(run_start).over(key_window)
            ),
        )
        .filter(is_run_end)
        .select(
            *keys,
            "_opening.first",
            last.alias("last"),
            (running_length - F.col("_opening.passed")).alias("length"),
            (F.col("_opening.at_edge") | next_row.isNull()).alias("at_edge"),
        )
    )


def compute_median_bounds(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute exact `lower` and `upper` medians per key from the `count` of each distinct value."""
    totals = histogram.groupBy(*keys).agg(F.sum("count").alias("_total"))
    ranked = with_preceding_aggregate(
        histogram, keys, [value_col], F.sum, "count", "_below"
    )
    count_below = F.coalesce("_below", F.lit(0))
    count_above = F.col("_total") - count_below - F.col("count")
    return (
        lookup_join(ranked, totals, keys)
        .filter(F.greatest(count_below, count_above) * 2 <= F.col("_total"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias("lower"), F.max(value_col).alias("upper"))
    )


def split_by_range(df: DataFrame, order_col: str, num_splits: int) -> list[DataFrame]:
    """Split `df` into at most `num_splits` ranges of `order_col` with similar row counts.

    `order_col` must be a non-null integer or timestamp column. Each split is a plain range filter,
    so scans can skip files outside the range.
    """
    is_timestamp = df.schema[order_col].dataType == TIME
    numeric_values = df.select(
        (F.unix_micros(order_col) if is_timestamp else F.col(order_col)).alias(
            order_col
        )
    )
    probabilities = [i / num_splits for i in range(1, num_splits)]
    boundaries = (
        numeric_values.approxQuantile(order_col, probabilities, 0.01)
        if probabilities
        else []
    )
    splits, remaining = [], df
    for boundary in sorted(set(boundaries)):
        upper_bound = F.lit(boundary).cast("long")
        in_range = F.col(order_col) <= (
            F.timestamp_micros(upper_bound) if is_timestamp else upper_bound
        )
        splits.append(remaining.filter(in_range))
        remaining = df.filter(~in_range)
    return [*splits, remaining]
