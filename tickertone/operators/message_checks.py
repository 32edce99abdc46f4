"""Data quality checks for invalid, late and missing messages in the signal job's topics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.times import time_bucket_index, shift
from tickertone.operators.messages import parse_messages
from tickertone.operators.ordered import with_preceding_aggregate
from tickertone.operators.windows import SlidingWindows
from tickertone.schemas import TEXT, TIME, record
from tickertone.session import materialize

_PARTITION_KEYS = ["topic", "partition_no"]


def with_error_reason(parsed: DataFrame, time_field: str) -> DataFrame:
    """Add the validation error `reason` to parsed messages. It is null for valid messages."""
    reason = (
        F.when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, "empty")
        .when(~F.col("readable"), "malformed")
        .when(F.col("ticker").isNull(), "no_ticker")
        .when(F.col(time_field).isNull(), "no_time")
    )
    return parsed.withColumn("reason", reason)


def find_invalid_messages(messages: DataFrame, time_field: str) -> DataFrame:
    """Return the raw messages that lack a parseable ticker or `time_field`, with the `reason`."""
    parsed = parse_messages(messages, record(ticker=TEXT, **{time_field: TIME}))
    invalid = with_error_reason(parsed, time_field).dropna(subset="reason")
    return invalid.select(*messages.columns, "reason")


def find_late_records(
    records: DataFrame,
    allowed_lateness: timedelta,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Find records more than `allowed_lateness` behind the max event time so far in their `topic`.

    `closed_windows` counts the record's windows that ended at or before the resulting watermark.
    """
    with_max_time = with_preceding_aggregate(
        records, ["topic"], ["seq"], F.max, "timestamp", "newest_seen"
    )
    watermark = shift("newest_seen", -allowed_lateness)
    index_before_first = time_bucket_index(
        shift("timestamp", -windows.length), windows.slide
    )
    last_closed_index = F.least(
        time_bucket_index("timestamp", windows.slide),
        time_bucket_index(shift(watermark, -windows.length), windows.slide),
    )
    return with_max_time.filter(F.col("timestamp") < watermark).withColumn(
        "closed_windows", (last_closed_index - index_before_first).cast("int")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between the messages of each `topic` and partition.

    Gaps are detected between contiguous offset ranges, so only boundary messages are looked up.
    """
    offset = F.col("record_offset")
    lower = F.col("previous")
    upper = F.col("first")
    offset_ranges = materialize(_find_contiguous_offset_ranges(messages))
    with_previous = with_preceding_aggregate(
        offset_ranges, _PARTITION_KEYS, ["first"], F.max, "last", "previous"
    )
    gap_cols = [
        (lower + 1).alias("first_missing"),
        (upper - 1).alias("last_missing"),
        (upper - lower - 1).alias("missing"),
    ]
    return (
        materialize(with_previous.filter(upper - lower > 1))
        .withColumn("record_offset", F.explode(F.array(lower, upper)))
        .join(messages, [*_PARTITION_KEYS, "record_offset"])
        .groupBy(*_PARTITION_KEYS, *gap_cols)
        .agg(
            F.max_by("appended_at", F.when(offset == lower, F.col("seq"))).alias(
                "stopped_at"
            ),
            F.min_by("appended_at", F.when(offset == upper, F.col("seq"))).alias(
                "resumed_at"
            ),
        )
    )


def _find_contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Find contiguous offset ranges, `first` to `last`. Tasks pack 64 offsets into each bitmap."""
    offset = F.col("record_offset")
    base = F.col("base")
    bits = F.col("bits")
    offset_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), offset.bitwiseAND(63).cast("int")
    )
    offset_blocks = messages.groupBy(
        *_PARTITION_KEYS, offset.bitwiseAND(~63).alias("base")
    )

    def find_boundary_offsets(neighbor_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(F.bitwise_not(neighbor_bits))
        return F.filter(
            F.sequence(base, base + 63),
            lambda _, bit_index: F.bit_get(boundary_bits, bit_index) == 1,
        )

    range_starts = find_boundary_offsets(F.shiftleft(bits, 1)).alias("first")
    range_ends = find_boundary_offsets(F.shiftrightunsigned(bits, 1)).alias("last")
    bitmaps = offset_blocks.agg(F.bit_or(offset_bit).alias("bits"))
    return bitmaps.select(
        *_PARTITION_KEYS, F.inline(F.arrays_zip(range_starts, range_ends))
    )
