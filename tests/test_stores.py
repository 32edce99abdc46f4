"""Tests that table and topic writes are atomic and idempotent."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df
from tests.compare import collect_sorted_rows
from tickertone.operators.keyed import last_per_key
from tickertone.schemas import DATE, LONG, MESSAGE_SCHEMA, TEXT, record
from tickertone.sources.folders import Folder
from tickertone.sources.stores import (
    AppendTable,
    DatePartitionedTable,
    SnapshotTable,
    read_stored,
)
from tickertone.sources.topics import (
    KafkaTopic,
    FolderTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)

SCHEMA = record(key=TEXT, value=LONG, day=DATE)
MONDAY = date(2025, 2, 10)
TUESDAY = date(2025, 2, 11)
FRIDAY = date(2025, 2, 14)
INITIAL_ROWS = [("a", 1, MONDAY), ("b", 1, TUESDAY), ("c", 1, TUESDAY)]


@pytest.fixture
def dated(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "a table"), SCHEMA, "day")
    table.replace_dates(make_df(spark, SCHEMA, INITIAL_ROWS))
    return table


def inject_failure(df):
    return df.withColumn(
        "value", F.when(F.col("key") == "c", F.raise_error("stop")).cast("long")
    )


def test_replace_dates_preserves_other_partitions_and_existing_readers(spark, dated):
    snapshot_df = dated.read()
    monday_path = dated.date_folders()[MONDAY]
    dated.replace_dates(make_df(spark, SCHEMA, [("b", 2, TUESDAY), ("d", 2, FRIDAY)]))
    assert collect_sorted_rows(dated.read()) == [
        ("a", 1, MONDAY),
        ("b", 2, TUESDAY),
        ("d", 2, FRIDAY),
    ]
    assert collect_sorted_rows(dated.read([FRIDAY])) == [("d", 2, FRIDAY)]
    keys_df = read_stored(spark, dated.folder.path, record(key=TEXT))
    assert collect_sorted_rows(keys_df) == [("a",), ("b",), ("d",)]
    assert dated.date_folders()[MONDAY] == monday_path
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS
    assert dated.superseded_folders() == [
        monday_path.replace(str(MONDAY), str(TUESDAY))
    ]


def test_merge_can_move_row_and_empty_its_old_partition(spark, dated):
    updates_df = make_df(spark, SCHEMA, [("a", 2, TUESDAY), ("b", 0, TUESDAY)])
    dated.merge(
        updates_df, lambda df: last_per_key(df, ["key"], ["value"]), also=[MONDAY]
    )
    assert collect_sorted_rows(dated.read()) == [
        ("a", 2, TUESDAY),
        ("b", 1, TUESDAY),
        ("c", 1, TUESDAY),
    ]
    assert collect_sorted_rows(dated.read([MONDAY])) == []


def test_failed_write_leaves_table_unchanged(spark, dated):
    with pytest.raises(Exception, match="stop"):
        dated.replace_dates(inject_failure(dated.read()))
    assert collect_sorted_rows(dated.read()) == INITIAL_ROWS


def test_append_is_idempotent_after_failed_attempt(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    df = make_df(spark, SCHEMA, INITIAL_ROWS)
    with pytest.raises(Exception, match="stop"):
        table.append(inject_failure(df.repartition(3)), "one")
    assert collect_sorted_rows(table.read()) == []
    for batch_id in ("one", "one", "two"):
        table.append(df, batch_id)
    assert collect_sorted_rows(table.read()) == sorted(INITIAL_ROWS * 2)
    assert spark.read.parquet(str(tmp_path)).count() == 6


def test_append_retry_writes_missing_partitions(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, "day")
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS[:1]), "one")
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS), "one")
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS
    assert collect_sorted_rows(table.read([TUESDAY, FRIDAY])) == INITIAL_ROWS[1:]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"day={MONDAY}",
        f"day={TUESDAY}",
    ]


def test_writer_expires_only_its_own_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickertone.sources.stores.KEPT_SNAPSHOTS", 2)
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
        make_df(spark, SCHEMA, INITIAL_ROWS)
    )
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for value in (1, 2, 3):
        table.replace(make_df(spark, SCHEMA, [("z", value, FRIDAY)]))
    assert sorted(int(path.name[-3:]) for path in tmp_path.iterdir()) == [0, 2, 3]
    assert collect_sorted_rows(read_stored(spark, str(tmp_path), SCHEMA)) == [
        ("z", 3, FRIDAY)
    ]


def test_rejects_directory_with_different_table_type(spark, dated, awkward_dir):
    with pytest.raises(ValueError, match="another kind of table"):
        AppendTable(spark, dated.folder.path, SCHEMA, "day")
    with pytest.raises(ValueError, match="another kind of table"):
        DatePartitionedTable(
            spark, f"{awkward_dir}/signal_history.parquet", SCHEMA, "day"
        )


def test_detects_concurrent_writer(spark, tmp_path):
    def write_with_concurrent_commit(path):
        Folder(spark, path).create()
        (tmp_path / "child").mkdir()

    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).add("child", write_with_concurrent_commit)


def test_parquet_topic_preserves_batch_order_and_skips_duplicates(spark, tmp_path):
    def publish(tickers, batch_id=None):
        df = make_df(spark, "watchlist", zip(tickers))
        FolderTopic(spark, str(tmp_path)).publish(df, df.schema, batch_id, ["ticker"])

    publish("cab", "z")
    publish("", "empty")
    publish("a", "y")
    publish("cab", "z")
    publish("abdd")
    stored_rows = FolderTopic(spark, str(tmp_path)).read().orderBy("seq").collect()
    assert b"".join(row["key"] for row in stored_rows) == b"abcadd"
    assert len({row["seq"] for row in stored_rows}) == 6


def test_open_topic_parses_kafka_url_into_options(spark):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/quotes")
    assert isinstance(topic, KafkaTopic)
    server_options = {"kafka.bootstrap.servers": "one.example:9092,two.example:9092"}
    assert topic.read_options == {
        **server_options,
        "subscribe": "quotes",
        "failOnDataLoss": "false",
    }
    expected_write_options = {**server_options, "topic": "quotes", "kafka.acks": "all"}
    assert topic.write_options.items() >= expected_write_options.items()
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://one.example:9092")


def test_kafka_records_preserve_order_within_and_across_partitions(spark):
    schema = (
        "partition int, offset bigint, timestamp timestamp, key binary, value binary"
    )
    offsets = [0, 4095, 4096, 2**40]
    kafka_rows = [(3, offset, at("10:00")) for offset in offsets] + [
        (515, 0, at("10:00:00.001"))
    ]
    messages_df = from_kafka_records(make_df(spark, schema, kafka_rows))
    assert messages_df.dtypes == make_df(spark, MESSAGE_SCHEMA, []).dtypes
    assert messages_df.select("seq").distinct().count() == 5
    partition_df = messages_df.filter("partition_no = 3").orderBy("seq")
    assert [row["record_offset"] for row in partition_df.collect()] == offsets
    topic_df = messages_df.orderBy(
        KafkaTopic(spark, "one.example:9092", "quotes").arrival(), "seq"
    )
    assert [row["record_offset"] for row in topic_df.collect()] == [*offsets, 0]


def test_to_kafka_records_partitions_by_ticker_and_sorts_within_partitions(spark):
    df = spark.range(0, 300, 1, 4).select(
        (F.col("id") % 3).cast("string").alias("ticker"), "id"
    )
    kafka_rows = (
        to_kafka_records(df, df.schema, [F.desc("id")])
        .select("*", F.spark_partition_id())
        .collect()
    )
    assert len({(key, partition_id) for key, _, partition_id in kafka_rows}) == 3
    ids = [json.loads(value)["id"] for key, value, _ in kafka_rows if key == b"0"]
    assert ids == list(range(297, -1, -3))
