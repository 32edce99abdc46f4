"""Distributed connected components for graphs of any size and topology."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.keyed import lookup_join
from tickertone.session import materialize, release_materialized

# Each task needs about 100 bytes of memory per edge.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in `edges` (two long columns) with a representative node as its `component`.

    Edges are repartitioned evenly, so high-degree nodes do not cause skew. Each task merges the
    nodes connected within its partition, and the contracted graph is repartitioned again. Each
    iteration uses a new random node order, which shrinks even a path graph by a constant factor
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.toDF("a", "b"))
    labels = None
    for seed in count():
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        node_mapping = materialize(
            _merge_within_partitions(edges.repartition(num_partitions), seed)
        )
        to_release = [edges] if labels is None else [edges, labels, node_mapping]
        labels = (
            node_mapping
            if labels is None
            else materialize(_relabel_nodes(labels, "component", node_mapping))
        )
        if num_partitions > 1:
            edges = materialize(_contract_edges(edges, node_mapping))
        release_materialized(*to_release)
        if num_partitions == 1:
            return labels


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    cross_edges = _relabel_nodes(
        _relabel_nodes(edges, "a", node_mapping), "b", node_mapping
    ).filter(F.col("a") != F.col("b"))
    return cross_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(df: DataFrame, node_col: str, node_mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, node_mapping.toDF(node_col, "_merged"), [node_col])
    return joined.withColumn(node_col, F.coalesce("_merged", node_col)).drop("_merged")


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash connected to it within any partition."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrays = [np.stack(batch.columns) for batch in batches]
        if not arrays:
            return
        endpoints, ranks = np.hstack(arrays).reshape(2, -1)
        _, first_indices, local_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        parents, (a, b) = np.arange(len(first_indices)), local_ids.reshape(2, -1)
        while not np.array_equal(a := parents[a], b := parents[b]):
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
        yield pa.record_batch(
            {
                "node": endpoints[first_indices],
                "leader": endpoints[first_indices[parents]],
            }
        )

    # Hashing a single long is a permutation, so node ranks never collide.
    ranked = edges.select(
        "a", "b", *[F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")]
    )
    return (
        ranked.mapInArrow(find_local_components, "node long, leader long")
        .groupBy("node")
        .agg(F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("component"))
    )
