"""Corpus preprocessing pipeline that converts raw documents to token ids in training order.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns. Extra columns pass through regardless of name, texts
are never truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import jobs
from tickertone.llm.curriculum import Curriculum, assign_round_robin_schedules
from tickertone.llm.line_dedup import LineDedup
from tickertone.llm.near_dedup import drop_near_duplicates
from tickertone.llm.quality import CoTraining
from tickertone.llm.rows import WORD_PATTERN, pack_columns, unpack_columns, word_count
from tickertone.session import materialize_step, release_materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained from the `labels` table.

    Texts that are null or have no words are always dropped. Duplicate rows get the same result.
    """
    model = CoTraining().fit(docs, jobs.read_table(spark, sf_dir, "labels"))
    return unpack_columns(
        model.score(_apply_to_columns(docs, "text", "lang", "source")).filter("keep")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document, dropping documents left with no words.

    `n_chars` is recomputed when lines are removed. Rows with a null id or text are unchanged, and
    duplicate rows get the same result.
    """
    row_without_text = F.col("row").withField("text", F.lit(""))
    deduped_df = LineDedup().apply(
        _apply_to_columns(docs, "doc_id", "text").withColumn("row", row_without_text)
    )
    has_removed_lines = F.col("removed_lines") > 0
    text = F.col("text")
    n_chars = F.when(has_removed_lines, F.length(text)).otherwise(F.col("row.n_chars"))
    return unpack_columns(
        deduped_df.filter(~has_removed_lines | text.rlike(WORD_PATTERN)),
        text=text,
        n_chars=n_chars,
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last. Identical rows count as duplicates, as do all texts with no words.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, with one row each time the curriculum samples them.

    Null is treated as a regular source, duplicate rows count as separate documents, and texts with
    no words are never sampled.
    """
    packed_df = pack_columns(
        docs, source=F.col("source"), identity=F.xxhash64("doc_id", "text")
    )
    schedules = assign_round_robin_schedules(docs, jobs.SCHEDULE_ROTATION)
    return unpack_columns(
        Curriculum(schedules, identity=["identity"]).mix(
            packed_df, word_count("row.text")
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids, verified by a round-trip decode.

    `training_order` increases with the order in which rows were written, but is not consecutive.
    Null text produces null ids, and empty text produces an empty array.
    """
    indexed_df = docs.select(
        "doc_id", "text", _storage_order(docs).alias("training_order")
    )
    return jobs.with_tokens(
        indexed_df, jobs.load_standard_vocabulary(), "training_order"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_near_duplicate),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet.

    Once a stage is written, its intermediate tables and the previous stage's output are deleted, so
    the shared directory never holds more than two versions of the corpus.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_step(partial(stage, spark, docs, sf_dir))
        release_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs


def _apply_to_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Select an operator's inputs and pack all columns into a struct so it cannot overwrite them."""
    return pack_columns(docs, **{name: F.col(name) for name in column_names})


def _storage_order(docs: DataFrame) -> Column:
    """Derive write order from file metadata when available, since Spark reads files in size order."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    part_number = F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "long"
    )
    return F.shiftleft(F.zeroifnull(part_number), 33) + metadata["row_index"]
