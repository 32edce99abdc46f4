"""Message topics backed by Kafka or a Parquet directory. Both expose the same schema to jobs."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.functions.times import utc_date
from tickertone.operators.keyed import lookup_join
from tickertone.operators.messages import encode
from tickertone.schemas import LONG, MESSAGE_SCHEMA, TIME, record
from tickertone.sources.folders import Folder
from tickertone.sources.stores import collect_distinct_dates
from tickertone.sources.tables import create_empty_df, read_parquet_stream

KAFKA_SCHEME = "kafka://"

# Maximum supported number of partitions in a Kafka topic.
MAX_PARTITIONS = 1 << 16

# A Parquet topic also stores hashes of each message's logical key (`subject`) and value (`digest`).
_PUBLISHED_MESSAGE_SCHEMA = record(MESSAGE_SCHEMA, subject=LONG, digest=LONG)


class Topic(Protocol):
    """A log of keyed messages."""

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all stored messages, or at least those for `dates`, as `MESSAGE_SCHEMA` rows."""

    def subscribe(self, limit: int = 0) -> DataFrame:
        """Return a streaming DataFrame of messages with `MESSAGE_SCHEMA`.

        A nonzero `limit` caps the number of files or messages per micro-batch. The rest are
        deferred to later micro-batches.
        """

    def arrival(self) -> Column:
        """Return a numeric sort key for arrival order across partitions. Break ties with `seq`."""

    def publish(
        self,
        records: DataFrame,
        schema: StructType,
        delivery_id: str | None = None,
        order: Sequence[str] = (),
        identity: Sequence[str] = (),
    ) -> None:
        """Publish each record as a message containing the `schema` fields, sorted by `order`.

        `delivery_id` identifies this batch of messages so that retries can be detected. A message
        supersedes earlier ones with the same ticker, timestamp and `identity` columns.
        """


def open_topic(spark: SparkSession, address: str, create: bool = False) -> Topic:
    """Open the topic at `address`, either `kafka://host:port[,host:port]/name` or a directory.

    If `create` is true, a missing directory is created.
    """
    if not address.startswith(KAFKA_SCHEME):
        if create:
            Folder(spark, address).create()
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, not {address}")
    return KafkaTopic(spark, servers, name)


class FolderTopic:
    """A topic stored as Parquet files, with exactly-once publishing.

    Each delivery is written to its own directory, partitioned by event date.
    """

    # Number of low bits that `monotonically_increasing_id` uses for the row number.
    _OFFSET_BITS = 33

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all stored messages, or only the partitions that `publish` wrote for `dates`."""
        return self._read(
            [self.folder.path] if dates is None else self._day_folders(dates),
            MESSAGE_SCHEMA,
        )

    def subscribe(self, limit: int = 0) -> DataFrame:
        """Stream existing messages, then new ones. Files that expire unread are skipped."""
        options = {"ignoreMissingFiles": True} | (
            {"maxFilesPerTrigger": limit} if limit else {}
        )
        return read_parquet_stream(
            self.spark, self.folder.path, MESSAGE_SCHEMA, partitioned=False, **options
        )

    def arrival(self) -> Column:
        """Return `seq`, which increases monotonically across the whole topic."""
        return F.col("seq")

    def publish(
        self,
        records: DataFrame,
        schema: StructType,
        delivery_id: str | None = None,
        order: Sequence[str] = (),
        identity: Sequence[str] = (),
    ) -> None:
        """Append `records` with `seq` above all existing values. Each task writes one partition.

        The write is skipped if `delivery_id` was already published. Without an ID, a message is
        skipped if it equals the one it would supersede, so a rerun publishes only new or changed
        messages. That comparison reads only the date partitions present in `records`.
        """
        if delivery_id and self.folder.find_last(f"[0-9]*-{delivery_id}"):
            return
        latest_delivery = self.folder.find_last("[0-9]*")
        if latest_delivery and not delivery_id:
            records = self._changed(_labelled(records, schema, identity)).select(
                records.columns
            )
        messages = _labelled(
            records.orderBy(*order) if order else records, schema, identity
        )
        first_partition = (
            self._last_partition(latest_delivery) + 1 if latest_delivery else 0
        )
        seq = F.monotonically_increasing_id() + (first_partition << self._OFFSET_BITS)
        sequenced_df = messages.withColumn("seq", seq).withColumns(
            {
                "partition_no": F.shiftright("seq", self._OFFSET_BITS),
                "record_offset": F.col("seq") % (1 << self._OFFSET_BITS),
                "appended_at": F.current_timestamp(),
            }
        )
        writer = sequenced_df.select(
            *_PUBLISHED_MESSAGE_SCHEMA.names, "day"
        ).write.partitionBy("day")
        self.folder.add(
            f"{first_partition:012d}-{delivery_id or 'load'}", writer.parquet
        )

    def _changed(self, messages: DataFrame) -> DataFrame:
        existing_df = self._read(
            self._day_folders(collect_distinct_dates(messages, "day")),
            _PUBLISHED_MESSAGE_SCHEMA,
        )
        latest_digests = existing_df.groupBy("subject").agg(
            F.max_by("digest", "seq").alias("digest")
        )
        return lookup_join(messages, latest_digests, ["subject", "digest"], "left_anti")

    def _last_partition(self, name: str) -> int:
        """Return the highest partition number in the delivery directory `name`.

        Spark includes the task index in each file name, so no data has to be read.
        """
        files = self.folder.find(f"{name}/day=*/part-*")
        task_indices = [int(path.rpartition("/")[2].split("-")[1]) for path in files]
        return int(name.partition("-")[0]) + max(task_indices, default=0)

    def _day_folders(self, dates: Collection[date]) -> list[str]:
        return (
            self.folder.find(f"[0-9]*/day={{{','.join(map(str, dates))}}}")
            if dates
            else []
        )

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


def _labelled(
    records: DataFrame, schema: StructType, identity: Sequence[str]
) -> DataFrame:
    """Encode `records` as messages and add the `subject` and `digest` hashes and a `day` column.

    `day` is the UTC date of the first timestamp field in `schema`.
    """
    event_time = next(
        (F.col(f.name) for f in schema if f.dataType == TIME), F.lit(None).cast(TIME)
    )
    return encode(records, schema).withColumns(
        {
            "subject": F.xxhash64("ticker", event_time, *identity),
            "digest": F.xxhash64("value"),
            "day": F.coalesce(utc_date(event_time).cast("string"), F.lit("none")),
        }
    )


class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    def __init__(self, spark: SparkSession, servers: str, name: str):
        self.spark = spark
        connection_options = {"kafka.bootstrap.servers": servers}
        # Readers skip records that the broker has lost or expired instead of failing.
        self.read_options = {
            **connection_options,
            "subscribe": name,
            "failOnDataLoss": "false",
        }
        # Writers wait for acks from all replicas, retry, and linger briefly to batch messages.
        self.write_options = {
            **connection_options,
            "topic": name,
            "kafka.acks": "all",
            "kafka.retries": "5",
            "kafka.linger.ms": "50",
        }

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all messages that the broker still retains."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    def subscribe(self, limit: int = 0) -> DataFrame:
        """Stream messages from the latest offsets, or resume from the query's checkpoint."""
        options = self.read_options | ({"maxOffsetsPerTrigger": limit} if limit else {})
        reader = self.spark.readStream.format("kafka").options(**options)
        return from_kafka_records(reader.option("startingOffsets", "latest").load())

    def arrival(self) -> Column:
        """Return the append time, since Kafka has no other ordering across partitions."""
        return F.unix_micros("appended_at")

    def publish(
        self,
        records: DataFrame,
        schema: StructType,
        delivery_id: str | None = None,
        order: Sequence[str] = (),
        identity: Sequence[str] = (),
    ) -> None:
        """Publish `records`, sorted by `order` within each ticker. Retries are not deduplicated."""
        messages = to_kafka_records(records, schema, order)
        messages.write.format("kafka").options(**self.write_options).save()


def to_kafka_records(
    records: DataFrame, schema: StructType, order: Sequence[str]
) -> DataFrame:
    """Encode `records` as Kafka `key` and `value` columns.

    If `order` is given, repartition by ticker so one task sends all of a ticker's records in order.
    """
    if order:
        records = records.repartition("ticker").sortWithinPartitions(*order)
    return encode(records, schema).select("key", "value")


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to `MESSAGE_SCHEMA`.

    `seq` encodes the full offset and the partition, so it is unique and preserves the broker's
    ordering within each partition, and therefore within each ticker.
    """
    seq = F.col("offset") * MAX_PARTITIONS + F.col("partition")
    return kafka_df.select(
        seq.alias("seq"),
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("appended_at"),
        "key",
        "value",
    )
