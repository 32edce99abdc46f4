"""Helpers for corpus operators to read text and pass unused columns through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes in `text` with U+FFFD, and null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def pack_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns into a `row` struct and add `extra_cols`, avoiding name collisions."""
    return df.select(F.struct("*").alias("row"), *_alias_columns(extra_cols))


def pack_non_text_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a `row` struct. Requires at least one such column."""
    return pack_columns(docs, text=F.col("text")).withColumn(
        "row", F.col("row").dropFields("text")
    )


def unpack_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the `row` struct and add `result_cols`, replacing columns with the same name."""
    names = df.schema["row"].dataType.names
    original_cols = {
        name.lower() if name.lower() in result_cols else name: F.col("row")[name]
        for name in names
    }
    return df.select(_alias_columns(original_cols | result_cols))


def bounded_sample(df: DataFrame, sample_hash: Column, limit: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows, selected by `sample_hash`.

    Rows are downsampled first, as every task would otherwise send `limit` rows to one partition.
    """
    stride = df.agg(F.approx_count_distinct(sample_hash)).first()[0] // (2 * limit) + 1
    return (
        df.filter(F.pmod(sample_hash, F.lit(stride)) == 0)
        .orderBy(sample_hash)
        .limit(limit)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]
