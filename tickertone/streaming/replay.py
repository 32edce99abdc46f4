"""Split stored messages at a timestamp to simulate a query restart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.messages import parse_messages
from tickertone.operators.ordered import compute_median_bounds
from tickertone.schemas import TIME, record
from tickertone.session import materialize


def compute_median_timestamp(records: DataFrame) -> Column:
    """Return the exact lower median `timestamp` as a literal, or null if `records` is empty."""
    histogram = materialize(records.groupBy(F.lit(0).alias("all"), "timestamp").count())
    median_row = (
        compute_median_bounds(histogram, ["all"], "timestamp")
        .select(F.unix_micros("lower"))
        .first()
    )
    return F.timestamp_micros(F.lit(median_row[0] if median_row else None).cast("long"))


def split_at_timestamp(
    messages: DataFrame, cutoff: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `messages` into those before `cutoff` and the rest, including null timestamps."""
    parsed_df = parse_messages(messages, record(timestamp=TIME))
    is_before_cutoff = F.coalesce(F.col("timestamp") < cutoff, F.lit(False))
    return parsed_df.filter(is_before_cutoff), parsed_df.filter(~is_before_cutoff)
