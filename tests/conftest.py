"""The Spark session and the data folders that the tests share."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.builders import write_table
from tickertone.schemas import TABLE_SCHEMAS
from tickertone.session import build_session
from tickertone.sources.folders import Folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tickertone tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Changes a session setting for the length of one test."""
    before = {}

    def change(key: str, value: object) -> None:
        before.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield change
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return folder


@pytest.fixture
def empty_dir(tmp_path) -> Path:
    """A data folder with all tables and no rows, to which a test may add its own."""
    folder = tmp_path / "data"
    for name in TABLE_SCHEMAS:
        write_table(folder, name, [])
    return folder


@pytest.fixture
def losses(spark, monkeypatch):
    """Makes Spark forget what its executor holds before each folder that a job writes."""
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    losses = []

    def after_a_loss(method):
        def wrapper(*args):
            environment.mapOutputTracker().removeOutputsOnExecutor(
                environment.executorId()
            )
            for cached in spark._jsc.getPersistentRDDs():
                environment.blockManager().master().removeRdd(cached, True)
            losses.append(method.__name__)
            return method(*args)

        return wrapper

    for name in ("claim", "add", "add_to_partitions"):
        monkeypatch.setattr(Folder, name, after_a_loss(getattr(Folder, name)))
    return losses
