"""Helpers for building small synthetic corpora and edge cases that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = "an ba de el fi go hu in jo ka lu me no or pa qui re so tu ve é ß".split()

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key count size slice node class term number cut lines features a.b".split()
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words, determined by `seed`."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from `rows`. Missing columns are null."""
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column with the literal "mine" for each name in `CONFLICTING_COLUMN_NAMES`."""
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    """Collect the values of `column` into a dictionary keyed by `doc_id`."""
    return {row["doc_id"]: row[column] for row in df.toArrow().to_pylist()}
