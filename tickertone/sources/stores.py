"""Parquet result tables whose writes can be safely interrupted and retried.

An in-place overwrite deletes the old rows before the new ones are committed and cannot read the
data it replaces. These tables add a directory per write instead. Each supports one writer at a time.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tickertone.session import materialize
from tickertone.sources.folders import Folder
from tickertone.sources.tables import create_empty_df, read_files, read_parquet_stream

# Number of snapshots to retain so that in-flight reads of older versions can finish.
KEPT_SNAPSHOTS = 10


def collect_distinct_dates(df: DataFrame, date_col: str) -> set[date]:
    """Collect the distinct dates in `df`. The result size is bounded by the date range."""
    return {row[0] for row in df.select(date_col).distinct().collect()}


def _build_date_partitioned_writer(df: DataFrame, date_col: str) -> DataFrameWriter:
    """Build a date-partitioned writer. Rebalancing splits skewed dates and avoids small files."""
    return df.hint("rebalance", date_col).write.partitionBy(date_col)


class _Table:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_col: str
    ):
        self.spark, self.schema = spark, schema
        self.folder = Folder(spark, path)
        last_child = self.folder.find_last("[^_.]*")
        if last_child and not last_child.startswith(f"{partition_col}="):
            raise ValueError(f"{path} holds another kind of table: it has {last_child}")

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(self.schema.names)


class AppendTable(_Table):
    """An append-only table that stores each named batch (`delivery`) exactly once.

    If `date_col` is set, rows are partitioned by it. It holds a date or a shorter period's index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_col: str | None = None,
    ):
        super().__init__(spark, path, schema, date_col or "delivery")
        self.date_col = date_col

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append `df` unless `batch_id` has already been written."""
        name = f"delivery={batch_id}"
        df = df.select(self.schema.names)
        if self.date_col:
            self.folder.add_to_partitions(
                name, _build_date_partitioned_writer(df, self.date_col).parquet
            )
        elif not self.folder.exists(name):
            self.folder.add(name, df.write.parquet)

    def subscribe(self) -> DataFrame:
        """Read appended batches as a stream. The table must not be partitioned by date."""
        self.folder.create()
        return read_parquet_stream(
            self.spark, self.folder.path, self.schema, partitioned=False
        )

    def read(self, dates: Collection[date | int] | None = None) -> DataFrame:
        """Read all rows, or only the partitions for `dates` without listing the others."""
        names = [""] if dates is None else [f"{self.date_col}={day}" for day in dates]
        return self._read(
            [self.folder.child(name) for name in names if self.folder.exists(name)]
        )


class _VersionedTable(_Table):
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema, "version")

    def version(self) -> int:
        """Return the latest version number, or -1 if there is none."""
        latest_dir = self.folder.find_last("version=*")
        return int(latest_dir.removeprefix("version=")) if latest_dir else -1

    def exists(self) -> bool:
        """Return whether any version has been written."""
        return self.version() >= 0


def _format_version_dir(version: int) -> str:
    return f"version={version:012d}"


class SnapshotTable(_VersionedTable):
    """A versioned table in which each write is a full snapshot."""

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write `df` as `version` (default: the next one), unless that version already exists."""
        name = _format_version_dir(self.version() + 1 if version is None else version)
        if not self.folder.exists(name):
            self.folder.add(name, df.select(self.schema.names).write.parquet)
            self.folder.discard_own(KEPT_SNAPSHOTS)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at `version` (default: the latest)."""
        version = self.version() if version is None else version
        return self._read(
            [self.folder.child(_format_version_dir(version))] if version >= 0 else []
        )


class DatePartitionedTable(_VersionedTable):
    """A long-term table partitioned by date. Each write rewrites only the affected partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_col: str
    ):
        super().__init__(spark, path, schema)
        self.date_col = date_col

    def date_folders(self) -> dict[date, str]:
        """Map each date to the plain Parquet directory holding its current data."""
        return {
            date.fromisoformat(path.rpartition("=")[2]): path
            for path in self._oldest_first()
        }

    def superseded_folders(self) -> list[str]:
        """List partition directories replaced by later writes, for a retention policy to expire."""
        return sorted(set(self._oldest_first()) - set(self.date_folders().values()))

    def _oldest_first(self) -> list[str]:
        return self.folder.find(f"version=*/{self.date_col}=*")

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only those for `dates`. Later writes don't affect the result."""
        partitions = self.date_folders().items()
        return self._read(
            [path for day, path in partitions if dates is None or day in dates]
        )

    def replace_dates(self, df: DataFrame, also: Collection[date] = ()) -> None:
        """Atomically overwrite the date partitions in `df`, plus those in `also` even if empty."""

        def write_version(path: str) -> None:
            _build_date_partitioned_writer(
                df.select(self.schema.names), self.date_col
            ).parquet(path)
            version_dir = Folder(self.spark, path)
            for day in also:
                version_dir.create(f"{self.date_col}={day.isoformat()}")

        self.folder.add(_format_version_dir(self.version() + 1), write_version)

    def upsert(self, df: DataFrame, key_cols: list[str]) -> None:
        """Upsert `df` on `key_cols`, which must determine each row's date partition."""
        if self.exists():
            df = materialize(df)
            existing_df = self.read(collect_distinct_dates(df, self.date_col))
            df = existing_df.join(df, key_cols, "left_anti").unionByName(df)
        self.replace_dates(df)

    def merge(
        self,
        df: DataFrame,
        resolve_conflicts: Callable[[DataFrame], DataFrame],
        also: Collection[date] = (),
    ) -> None:
        """Merge `df` into its partitions, applying `resolve_conflicts` to the old and new rows.

        `also` lists additional dates whose rows may conflict with the new ones.
        """
        if not self.exists():
            self.replace_dates(resolve_conflicts(df))
            return
        dates = collect_distinct_dates(df, self.date_col).union(also)
        combined_df = self.read(dates).unionByName(df, allowMissingColumns=True)
        self.replace_dates(resolve_conflicts(combined_df), dates)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to the snapshot table at `path` and read it back."""
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def write_partitioned_snapshots(
    df: DataFrame, path: str, partition_col: str, values: list[str]
) -> list[DataFrame]:
    """Split `df` into a snapshot table `path/partition_col=value` per value, in a single pass."""
    spark = df.sparkSession
    schema = df.drop(partition_col).schema
    names = [f"{partition_col}={value}" for value in values]
    tables = [SnapshotTable(spark, f"{path}/{name}", schema) for name in names]

    def write_partitions(staging_path: str) -> None:
        df.write.partitionBy(partition_col).parquet(staging_path)
        for name in names:
            Folder(spark, staging_path).create(name)

    version = max(table.version() for table in tables) + 1
    Folder(spark, path).add_to_partitions(
        _format_version_dir(version), write_partitions
    )
    return [table.read() for table in tables]


def overwrite_date_partitions(df: DataFrame, path: str, date_col: str) -> DataFrame:
    """Overwrite the date partitions present in `df` and return the full table at `path`."""
    table = DatePartitionedTable(df.sparkSession, path, df.schema, date_col)
    table.replace_dates(df)
    return table.read()


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current rows of any table type in this module, or plain Parquet, using `schema`."""
    table_dir = Folder(spark, path)
    if not table_dir.find_last("version=*"):
        return read_files(spark, path, schema)
    if date_partition := table_dir.find_last("version=*/*=*"):
        return DatePartitionedTable(
            spark, path, schema, date_partition.partition("=")[0]
        ).read()
    return SnapshotTable(spark, path, schema).read()
