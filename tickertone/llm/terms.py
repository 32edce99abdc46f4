"""Count the terms in a corpus, and sum term values per document.

Terms are the units a model splits text into, such as words or bytes with their context. The term
table can be arbitrarily large. A bounded set of the most common terms is broadcast, so most lookups
happen map-side and only the remaining terms are joined. This also keeps hot keys out of the join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.llm import batches
from tickertone.llm.rows import sanitize_text
from tickertone.session import materialize

MAX_COMMON_TERMS = 1 << 18

# Longer terms are never treated as common, which bounds the broadcast size.
MAX_COMMON_TERM_BYTES = 64

# A task flushes its partial counts once it buffers more than this many distinct terms.
_MAX_BUFFERED_TERMS = 1 << 19


@dataclass(frozen=True)
class Splitter:
    """A tokenizer whose `split` takes `chunk_bytes` at a time and returns one or more terms per text.

    `term_type` is "long" or "string".
    """

    split: Callable[[pa.Array], pa.ListArray]
    term_type: str
    chunk_bytes: int

    def chunks(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Slice `record_batches` into chunks with about `chunk_bytes` of `text` each."""
        for batch in record_batches:
            yield from (
                batch[row_slice]
                for row_slice in batches.chunks(batch["text"], self.chunk_bytes)
            )

    def counted(self, texts: pa.Array) -> pa.RecordBatch:
        """Return the `count` per `term` in `texts`. For numbers, sorting is faster than hashing."""
        terms = self.split(texts).flatten()
        if self.term_type == "long":
            columns = np.unique(terms.to_numpy(), return_counts=True)
        else:
            columns = pc.value_counts(terms).flatten()
        return pa.record_batch(list(columns), ["term", "count"])

    def finder(self, vocabulary: pa.Array) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that maps terms to their indices in `vocabulary`, or -1 if missing."""
        if self.term_type == "long":
            index = pd.Index(vocabulary.to_numpy())
            return lambda terms: index.get_indexer(terms.to_numpy())
        return lambda terms: pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()


def count_terms(docs: DataFrame, splitter: Splitter) -> DataFrame:
    """Return each distinct `term` in the texts of `docs`, with its `count`."""

    def merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(counts).group_by("term", use_threads=False)
        sums = grouped.aggregate([("count", "sum")]).select(["term", "count_sum"])
        return sums.rename_columns(["term", "count"]).to_batches()

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in splitter.chunks(record_batches):
            buffer.append(splitter.counted(chunk["text"]))
            if sum(map(len, buffer)) > 2 * _MAX_BUFFERED_TERMS:
                buffer = merge_counts(buffer)
                if sum(map(len, buffer)) > _MAX_BUFFERED_TERMS:
                    yield from buffer
                    buffer = []
        if buffer:
            yield from merge_counts(buffer)

    batches.limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition, f"term {splitter.term_type}, count long"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def most_common(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows: all short terms whose `count` reaches a power-of-two cutoff.

    The cutoff comes from a histogram, because a sort would send every task's terms to one partition.
    """
    short_terms = counts.where(
        F.octet_length(F.col("term").cast("string")) <= MAX_COMMON_TERM_BYTES
    )
    log2_count = F.floor(F.log2("count"))
    min_exponent, cumulative_terms = 64, 0
    for exponent, num_terms in sorted(
        short_terms.groupBy(log2_count).count().collect(), reverse=True
    ):
        if (cumulative_terms := cumulative_terms + num_terms) <= limit:
            min_exponent = exponent
    return short_terms.where(log2_count >= min_exponent)


def sum_over_terms(
    docs: DataFrame,
    splitter: Splitter,
    common_terms: DataFrame,
    with_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each document's `row`, `n_terms`, and each value summed over the terms in its `text`.

    `common_terms` is a small lookup table of `term` and value columns, which must be doubles.
    `with_values` adds the same value columns to any DataFrame with a `term` column.
    """
    spark = docs.sparkSession
    value_cols = [name for name in common_terms.columns if name != "term"]
    broadcast_terms = spark.sparkContext.broadcast(common_terms.toArrow())

    def sum_common_terms(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        find_indices = splitter.finder(broadcast_terms.value["term"].combine_chunks())
        values = {
            name: np.append(broadcast_terms.value[name], 0.0) for name in value_cols
        }
        for chunk in splitter.chunks(record_batches):
            terms = splitter.split(chunk["text"])
            flat_terms, offsets = terms.flatten(), batches.lengths_to_offsets(
                terms.value_lengths().to_numpy()
            )
            indices = find_indices(flat_terms)
            unmatched_idx = np.flatnonzero(indices < 0)
            columns = {
                "row": chunk["row"],
                "n_terms": np.diff(offsets),
                "others": batches.to_list_array(
                    flat_terms.take(unmatched_idx),
                    np.searchsorted(unmatched_idx, offsets),
                ),
            }
            sums = {
                name: np.add.reduceat(values[name][indices], offsets[:-1])
                for name in value_cols
            }
            yield pa.record_batch(columns | sums)

    batches.limit_arrow_batch_size(spark)
    added_fields = [
        f"n_terms long, others array<{splitter.term_type}>",
        *[f"{n} double" for n in value_cols],
    ]
    schema = StructType(
        [docs.schema["row"], *StructType.fromDDL(", ".join(added_fields))]
    )
    common_sums = docs.select("row", sanitize_text().alias("text")).mapInArrow(
        sum_common_terms, schema
    )
    common_sums = materialize(
        common_sums.withColumn("number", F.monotonically_increasing_id())
    )
    remaining_sums = (
        with_values(common_sums.select("number", F.explode("others").alias("term")))
        .groupBy("number")
        .agg(F.struct(*[F.sum(name).alias(name) for name in value_cols]).alias("rest"))
    )
    totals = [
        (F.col(n) + F.coalesce(F.col("rest")[n], F.lit(0.0))).alias(n)
        for n in value_cols
    ]
    return common_sums.join(remaining_sums, "number", "left").select(
        "row", "n_terms", *totals
    )
