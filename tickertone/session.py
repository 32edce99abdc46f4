"""Spark session setup and shared staging storage that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from tickertone.sources.folders import Folder

SHARED_DIR_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_staging_dirs: ContextVar[list[Folder] | None] = ContextVar("stages", default=None)
_materialized_dirs: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def build_session(
    app_name: str, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on its settings."""
    conf = SparkConf().setAll(list({**SESSION_SETTINGS, **(overrides or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in one process. `local-cluster` has separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured outside local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickertone-"))
    return sc.getCheckpointDir()


def get_working_dir(spark: SparkSession) -> Folder:
    """Return this library's subdirectory of the shared directory."""
    return Folder(spark, f"{get_shared_dir(spark).rstrip('/')}/tickertone")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory and read it back to truncate its lineage.

    The data survives executor loss. It is stored as Parquet, so downstream steps can prune columns
    and Spark plans joins from its actual size instead of an estimate. It is deleted when the
    application exits, or earlier by `release_materialized` or `temporary_stages`.
    """
    working_dir = get_working_dir(df.sparkSession)
    path = working_dir.claim("stage")
    if (staging_dirs := _staging_dirs.get()) is not None:
        staging_dirs.append(working_dir)
    df.write.parquet(path)
    working_dir.discard_own_on_exit()
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_dirs[materialized_df] = working_dir
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames. They must not be read afterwards."""
    for df in dfs:
        _materialized_dirs.pop(df).discard_own(keep=0)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete data materialized within this context on exit. Consume results before exiting."""
    staging_dirs = []
    token = _staging_dirs.set(staging_dirs)
    try:
        yield
    finally:
        _staging_dirs.reset(token)
        for directory in staging_dirs:
            directory.discard_own(keep=0)


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step` and delete its intermediate materializations."""
    with temporary_stages():
        result_df = materialize(step())
        _staging_dirs.get().remove(_materialized_dirs[result_df])
    if (outer_staging_dirs := _staging_dirs.get()) is not None:
        outer_staging_dirs.append(_materialized_dirs[result_df])
    return result_df
