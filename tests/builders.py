"""Helpers for building small test rows, DataFrames and input tables."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.schemas import TABLE_SCHEMAS


def at(time_of_day: str, day: int = 12) -> datetime:
    """Return a UTC timestamp for the given time and day in February 2025."""
    return datetime.fromisoformat(f"2025-02-{day:02d}T{time_of_day}").replace(
        tzinfo=UTC
    )


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using `schema`. Missing fields are null."""
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=False))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from `rows`. `schema` may be a StructType, input table name or DDL string."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(data_dir: Path, name: str, rows: Iterable[dict | tuple]) -> None:
    """Atomically append `rows` to the input table `name` as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[name], rows), table_dir / f"_{file_name}"
    )
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def read_rows(data_dir: Path, name: str) -> list[dict]:
    """Read the input table `name` as a list of dictionaries."""
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def make_message(seq: int, value: dict | str | bytes | None) -> dict:
    """Build a topic record, serializing a dict value as JSON and encoding text as UTF-8."""
    if isinstance(value, dict):
        value = json.dumps(value, default=datetime.isoformat)
    if isinstance(value, str):
        value = value.encode()
    metadata = {
        "seq": seq,
        "partition_no": 0,
        "record_offset": seq,
        "appended_at": at("00:00"),
    }
    return {**metadata, "value": value}


def quote(
    ticker: str, time_of_day: str, close: float = 100.0, momentum_pct: float = 0.0
) -> dict:
    """Build a quote record."""
    return {
        "ticker": ticker,
        "timestamp": at(time_of_day),
        "close": close,
        "momentum_pct": momentum_pct,
    }


def news(ticker: str, time_of_day: str, headline: str = "shares rally") -> dict:
    """Build a news record."""
    return {"ticker": ticker, "timestamp": at(time_of_day), "headline": headline}
