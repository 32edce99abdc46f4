"""Table-backed streaming state that supports lookups for arbitrarily late records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.functions.times import HOUR, time_bucket_index, shift
from tickertone.schemas import LONG, record
from tickertone.sources.stores import AppendTable


class HourlyPartitionedTable:
    """An append-only table partitioned by the hour of `time_col`.

    A micro-batch appends only its own rows and reads only the partitions it needs, so its cost does
    not grow with the table. Unlike a watermark, this places no limit on lateness.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_col: str
    ):
        self._table = AppendTable(spark, path, record(schema, hour=LONG), "hour")
        self._time = time_col

    def append(self, df: DataFrame, delivery_id: str) -> None:
        """Append `df` idempotently. Use as a query's last sink so a retry can redo the others."""
        self._table.append(
            df.withColumn("hour", time_bucket_index(self._time, HOUR)), delivery_id
        )

    def around(self, df: DataFrame, tolerance: timedelta = timedelta(0)) -> DataFrame:
        """Return a superset of the stored rows within `tolerance` of any timestamp in `df`."""
        if not self._table.folder.exists():
            return self._table.read([]).drop("hour")
        start = shift(self._time, -tolerance)
        end = shift(self._time, tolerance)
        hour_bucket = F.explode(
            F.sequence(time_bucket_index(start, HOUR), time_bucket_index(end, HOUR))
        )
        hours, *bounds_micros = (
            df.withColumn("hour", hour_bucket)
            .agg(
                F.collect_set("hour"),
                F.unix_micros(F.min(start)),
                F.unix_micros(F.max(end)),
            )
            .first()
        )
        bounds = [
            F.timestamp_micros(F.lit(micros).cast("long")) for micros in bounds_micros
        ]
        return (
            self._table.read(hours)
            .filter(F.col(self._time).between(*bounds))
            .drop("hour")
        )
