"""Readers that load input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.sources.folders import Folder

# Typical maximum size of a Parquet row group, which Spark cannot split.
ROW_GROUP_BYTES = 128 << 20

# Minimum amount of text that justifies the overhead of a separate task.
MIN_TASK_BYTES = 256 << 10

# By default, a file stream ignores files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "1000000d"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name`, which may be a Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from the Parquet table at `path`."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(schema.names)


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a base lexicon of tab-separated terms and valences, ignoring any extra fields."""
    fields = F.split("value", "\t")
    # A file split has fewer lines than bytes, so this increases monotonically across the file.
    line_no = F.col("_metadata.file_block_start") + F.monotonically_increasing_id() % (
        1 << 33
    )
    return spark.read.text(path).select(
        line_no.alias("line_no"),
        fields[0].alias("term"),
        F.get(fields, 1).try_cast("double").alias("valence"),
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitioned: bool = True,
    **options,
) -> DataFrame:
    """Stream the Parquet files under `path`, with partition discovery only if `partitioned`.

    Every file is read regardless of its modification time. Unless limited by `options`, each
    micro-batch includes all available files, so file order never causes late records.
    """
    recursive_lookup = not partitioned or Folder(spark, path).is_file()
    reader = spark.readStream.options(
        recursiveFileLookup=recursive_lookup, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.options(**options).schema(schema).parquet(path).select(schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from query plans."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def repartition_if_needed(
    df: DataFrame, static_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a newly read `df` if it has too few input files to use the available cores.

    Useful before parsing or scoring text. A table with enough files or row groups for every core
    is returned unchanged, so large inputs are never shuffled. For a stream, pass a batch read of
    the same source as `static_df`.
    """
    source_df = df if static_df is None else static_df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(source_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    if size_bytes >= num_cores * ROW_GROUP_BYTES or num_partitions < 2 * max(
        len(source_df.inputFiles()), 1
    ):
        return df
    return df.repartition(num_partitions)
