"""Exact top-k search over vectors, pruned by segment statistics (Hwang, Han and Ahn, 2012).

A vector is summarized by the mean and standard deviation of each of its segments. The distance
between two summaries is a lower bound on the distance between their vectors, so a candidate whose
summary is too far from a query cannot be in its top k. Pruning proceeds from long segments to short
ones, and only the candidates that pass every level are scored exactly.

Queries and candidates are hash-partitioned into blocks by id. A task holds one block of each,
regardless of the vector values, and emits only k rows per query.
"""

import math
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickertone.llm import batches
from tickertone.session import materialize

Metric = Literal["inner_product", "squared_distance"]

# Vector components per block, and rows of a block compared in a single step.
BLOCK_VALUES = 1 << 20
_STEP_ROWS = 512

# The segment length shrinks by this factor at each resolution.
_REFINEMENT_FACTOR = 4

# Above this fraction of remaining pairs, a full matrix product is faster than indexing the pairs.
_DENSE_THRESHOLD = 0.02

# Bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    skip_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to `k` best candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Candidates are ranked by
    highest inner product or lowest squared distance, with ties broken by the smaller `vec_id`.
    Scores are exact longs if both sides have integer embeddings, and doubles otherwise.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its
    vector is large enough to overflow a score. Shorter vectors are zero-padded. Duplicate ids are
    resolved by keeping the greatest vector. The result is empty if either input is empty.
    """
    if k < 1 or metric not in Metric.__args__:
        raise ValueError(f"k must be positive, and the metric one of {Metric.__args__}")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    value_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _clean_vectors(queries, value_type), _clean_vectors(
        candidates, value_type
    )

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    grid_cols = _blocks(candidates, block_values)
    grid_rows = max(_blocks(queries, block_values), math.ceil(parallelism / grid_cols))
    tiles = _group_by_tile(
        queries, row=_block_id(grid_rows), column=_explode_block_ids(grid_cols)
    ).cogroup(
        _group_by_tile(
            candidates, row=_explode_block_ids(grid_rows), column=_block_id(grid_cols)
        )
    )
    search = TileSearch(k, metric, skip_own_id)
    tile_results = tiles.applyInArrow(
        lambda left, right: search.run(left, right),
        f"query_id long, vec_id long, gain {value_type}",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("gain"), "vec_id")
    )
    score = F.col("gain") if metric == "inner_product" else -F.col("gain")
    ranked = tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", score.alias("score")
    )
    return ranked.filter(F.col("rank") <= k)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to the integer `floor(scale * x)`, or null if it is not finite."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def _clean_vectors(vectors: DataFrame, value_type: str) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    is_in_range = squared_norm < (2.0**61 if value_type == "long" else 1e300)
    return materialize(
        vectors.filter(F.col("vec_id").isNotNull() & is_in_range)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").cast(f"array<{value_type}>").alias("embedding"))
    )


def _blocks(vectors: DataFrame, block_values: int) -> int:
    num_vectors, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return max(math.ceil(num_vectors * (dim or 1) / block_values), 1)


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _group_by_tile(vectors: DataFrame, row: Column, column: Column):
    return vectors.select("*", row.alias("row"), column.alias("column")).groupBy(
        "row", "column"
    )


def segment_summary(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute each segment's mean and standard deviation, scaled to preserve the vector's norm."""
    padded = np.pad(
        vectors.astype(np.float64), [(0, 0), (0, -vectors.shape[1] % segment_length)]
    )
    if segment_length == 1:
        return padded
    segments = padded.reshape(
        len(vectors), padded.shape[1] // segment_length, segment_length
    )
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


class Vectors(NamedTuple):
    """A chunk of a block's vectors, with their squared norms and coarse-to-fine summaries."""

    ids: np.ndarray
    values: np.ndarray
    squares: np.ndarray
    summaries: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        """Summarize `values` at every resolution, down to single components."""
        lengths = [1]
        while lengths[0] * _REFINEMENT_FACTOR < values.shape[1]:
            lengths.insert(0, lengths[0] * _REFINEMENT_FACTOR)
        summaries = [segment_summary(values, length) for length in lengths]
        return cls(ids, values, np.square(summaries[-1]).sum(axis=1), summaries)


@dataclass(frozen=True)
class TileSearch:
    """Top-k search of one block of queries against one block of candidates.

    A `gain` is a score signed so that higher is better.
    """

    k: int
    metric: Metric
    skip_own_id: bool

    def run(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each query's top `k` candidates in this block."""
        tables = queries, candidates
        lengths = [
            table["embedding"].combine_chunks().value_lengths() for table in tables
        ]
        dim = int(np.concatenate(lengths).max(initial=1))
        query_chunks, candidate_chunks = (_split_block(table, dim) for table in tables)
        value_type = queries.schema.field("embedding").type.value_type
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "gain": value_type}
        )
        return pa.Table.from_batches(
            [self._best(chunk, candidate_chunks, schema) for chunk in query_chunks],
            schema,
        )

    def survivors(
        self, queries: Vectors, candidates: Vectors, min_gains: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose summary bounds reach the per-query `min_gains`."""
        squared_norm_sums = queries.squares[:, None] + candidates.squares
        min_gain = min_gains[:, None]
        squared_radius = (
            squared_norm_sums - 2 * min_gain
            if self.metric == "inner_product"
            else -min_gain
        )
        # Two summaries are within `squared_radius` if their dot product is at least this value.
        min_dot = ((1 - _TOLERANCE) * squared_norm_sums - squared_radius) / 2
        mask = np.ones(min_dot.shape, bool)
        for query_summary, candidate_summary in zip(
            queries.summaries, candidates.summaries, strict=True
        ):
            if np.count_nonzero(mask) > _DENSE_THRESHOLD * mask.size:
                mask &= query_summary @ candidate_summary.T >= min_dot
            else:
                i, j = mask.nonzero()
                mask[i, j] = (
                    _rowwise_dot(query_summary[i], candidate_summary[j])
                    >= min_dot[i, j]
                )
        return mask

    def _best(
        self, queries: Vectors, candidate_chunks: list[Vectors], schema: pa.Schema
    ) -> pa.RecordBatch:
        min_gains = np.full(len(queries.ids), -np.inf)
        query_idx = np.int64([])
        vec_ids = np.int64([])
        gains = np.empty(0, queries.values.dtype)
        for candidates in candidate_chunks:
            mask = self.survivors(queries, candidates, min_gains)
            if self.skip_own_id:
                mask &= queries.ids[:, None] != candidates.ids
            i, j = mask.nonzero()
            pair_batches = np.array_split(
                np.arange(len(i)), len(i) // (8 * _STEP_ROWS) + 1
            )
            exact_gains = [
                self._gains(queries.values[i[p]], candidates.values[j[p]])
                for p in pair_batches
            ]
            query_idx = np.append(query_idx, i)
            vec_ids = np.append(vec_ids, candidates.ids[j])
            gains = np.concatenate([gains, *exact_gains])

            sort_order = np.lexsort((vec_ids, -gains, query_idx))
            ranks = batches.places(batches.lengths_to_offsets(np.bincount(query_idx)))
            kth_idx = sort_order[ranks == self.k - 1]
            top_idx = sort_order[ranks < self.k]
            min_gains[query_idx[kth_idx]] = gains[kth_idx]
            query_idx = query_idx[top_idx]
            vec_ids = vec_ids[top_idx]
            gains = gains[top_idx]
        return pa.record_batch([queries.ids[query_idx], vec_ids, gains], schema=schema)

    def _gains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if self.metric == "inner_product":
            return _rowwise_dot(a, b)
        return -_rowwise_dot(a - b, a - b)


def _rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def _split_block(block: pa.Table, dim: int) -> list[Vectors]:
    """Split a block into chunks. The first are small, to establish pruning thresholds cheaply."""
    embeddings = block["embedding"].combine_chunks()
    flat_values = embeddings.flatten().to_numpy()
    ids = block["vec_id"].to_numpy()
    values = np.zeros((len(ids), dim), flat_values.dtype)
    values[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = (
        flat_values
    )
    offsets = [
        0,
        _STEP_ROWS // 16,
        _STEP_ROWS // 4,
        *range(_STEP_ROWS, len(ids), _STEP_ROWS),
    ]
    offsets = [*(offset for offset in offsets if offset < len(ids)), len(ids)]
    return [
        Vectors.of(ids[chunk], values[chunk])
        for chunk in map(slice, offsets, offsets[1:])
    ]
