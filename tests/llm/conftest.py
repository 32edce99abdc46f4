"""Spark configuration tuned for the small corpora in these tests."""

import pytest


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
