"""Shared DataFrame helpers for quotes, news, polls and reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.sentiment import LABELS


def filter_valid_events(records: DataFrame) -> DataFrame:
    """Keep records with a non-null ticker and timestamp, both of which windowing requires."""
    return records.filter(F.isnotnull("ticker") & F.isnotnull("timestamp"))


def watched(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows whose ticker exactly matches a watchlist entry."""
    return df.join(watchlist, "ticker", "left_semi").select(df.columns)


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Keep manually labeled rows that have a headline and one of the three valid labels."""
    return labels.filter(F.col("headline").isNotNull() & F.col("label").isin(*LABELS))


def create_constant_rows(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create one row of constant `columns`, or one row per element if a column is a generator."""
    return spark.range(1, numPartitions=1).select(*columns)
