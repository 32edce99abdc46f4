"""Jobs that run the corpus operators with default settings on the tables in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and
`embeddings` (vec_id, embedding).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.columns import with_pushdown_barrier
from tickertone.llm import pieces, search
from tickertone.llm.curriculum import Curriculum, assign_round_robin_schedules
from tickertone.llm.line_dedup import LineDedup
from tickertone.llm.near_dedup import near_duplicate_classes
from tickertone.llm.ppm import PpmModel
from tickertone.llm.quality import CoTraining
from tickertone.llm.rows import word_count
from tickertone.llm.unigram import UnigramModel
from tickertone.operators.keyed import lookup_join
from tickertone.session import materialize
from tickertone.sources.tables import repartition_if_needed, get_table_path

# Schedules assigned round-robin to sources: decreasing, constant and increasing (means 5, 2 and 1).
SCHEDULE_ROTATION = ((8.0, 5.0, 2.0), (2.0,), (0.25, 0.75, 2.25))

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name`, repartitioning it across the cores if it is a single small file."""
    return repartition_if_needed(
        spark.read.parquet(get_table_path(str(data_dir), name))
    )


def load_standard_vocabulary(path: str | None = None) -> pieces.Vocabulary:
    """Load the vocabulary from `path`, defaulting to `TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    return pieces.read_vocabulary(
        path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], TOKENIZER_FILE)
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train on the labels and return each document's per-view and combined scores and `keep`."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = (
        CoTraining().fit(docs, read_table(spark, data_dir, "labels")).score(docs)
    )
    return scored_df.select(
        "doc_id", "content_score", "page_score", "quality_score", "keep"
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    deduped_df = LineDedup().apply(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select("doc_id", "text", "removed_lines")


def plan_curriculum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan when and how often each document is sampled, using the corpus word count as the budget.

    Documents are sorted by their first position, with unsampled documents last.
    """
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    plan_df = Curriculum(
        assign_round_robin_schedules(doc_sizes, SCHEDULE_ROTATION)
    ).plan(doc_sizes, F.col("size"))
    plan_df = plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return plan_df.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def classify_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id and size of its exact and near-duplicate cluster."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def with_tokens(
    docs: DataFrame, vocabulary: pieces.Vocabulary, *extra_cols: str
) -> DataFrame:
    """Return each `doc_id` with its `token_ids`, `n_tokens` and whether the text round-trips."""
    encoded = with_pushdown_barrier(token_ids=pieces.encode("text", vocabulary))
    return docs.select("doc_id", *extra_cols, "text", encoded).select(
        "doc_id",
        *extra_cols,
        "token_ids",
        F.zeroifnull(F.array_size("token_ids")).alias("n_tokens"),
        pieces.decode("token_ids", vocabulary)
        .eqNullSafe(F.col("text"))
        .alias("round_trips"),
    )


def tokenize(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip decoding check."""
    return with_tokens(
        read_table(spark, data_dir, "documents"), load_standard_vocabulary(model_path)
    )


def score_language(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Compute each document's log10 probability under a PPM model and a unigram baseline.

    Both models train on all documents except the `held_out` ones: one in `folds`, chosen by the
    id's CRC-32. Both lowercase ASCII letters.
    """
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(0)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        is_held_out.alias("held_out"),
        "text",
    )
    train_df = docs.filter(~F.col("held_out"))
    join_keys = ["doc_id", "text_hash", "held_out"]
    unigram_df = UnigramModel.fit(train_df).score(docs)
    ppm_df = PpmModel.fit(train_df, fold_case=True).score(docs)
    return lookup_join(unigram_df, ppm_df.dropDuplicates(join_keys), join_keys).drop(
        "text_hash"
    )


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top `k` other embeddings by inner product for each id divisible by `query_every`.

    Components are first quantized to integer multiples of 1 / `scale`, so that scores are exact.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize("embedding", scale).alias("embedding")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)
