"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def shift(timestamp: Column | str, duration: timedelta) -> Column:
    """Add `duration` to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div_duration(microseconds: Column, interval: timedelta) -> Column:
    """Floor-divide `microseconds` by `interval`."""
    divisor = F.lit(to_micros(interval))
    return F.call_function("div", microseconds - F.pmod(microseconds, divisor), divisor)


def time_bucket_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index, counted from the epoch, of the `interval` bucket containing `timestamp`."""
    return floor_div_duration(F.unix_micros(timestamp), interval)


def period_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Floor `timestamp` to the start of its epoch-aligned `interval` bucket."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def event_sort_key(time_col: str = "timestamp", seq_col: str = "seq") -> Column:
    """Build a numeric sort key that orders records by `time_col`, then by any 64-bit `seq_col`.

    Spark selects the first or last row with a hash aggregate for a numeric key, but needs a sort
    for a struct key.
    """
    return F.unix_micros(time_col).try_cast("decimal(18,0)") * F.lit(
        Decimal(2**64)
    ) + F.col(seq_col)
