"""Tests for pruned top-k vector search against brute-force results."""

import math

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from tickertone.llm.search import TileSearch, Vectors, quantize, segment_summary, top_k


def table(spark, rows, element_type="long"):
    return make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)


def brute_force_top_k(vectors, query_ids, k, metric):
    for query_id in query_ids:
        if metric == "inner_product":
            scores, sign = vectors @ vectors[query_id], -1
        else:
            scores, sign = ((vectors - vectors[query_id]) ** 2).sum(axis=1), 1
        top_ids = sorted(
            set(range(len(vectors))) - {query_id}, key=lambda n: (sign * scores[n], n)
        )[:k]
        yield from (
            (query_id, rank, n, scores[n].item())
            for rank, n in enumerate(top_ids, start=1)
        )


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
@pytest.mark.parametrize("kind", ["long", "double"])
def test_results_are_exact_with_many_ties_and_blocks(spark, metric, kind):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-2, 3, (1500, 21)).cumsum(axis=1) * (
        1 if kind == "long" else 0.25
    )
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist()), kind)
    actual = top_k(df.filter("vec_id % 50 = 0"), df, 7, metric, block_values=21 * 600)
    assert_same_rows(actual, brute_force_top_k(vectors, range(0, 1500, 50), 7, metric))


def test_integer_scores_beyond_double_precision_are_exact(spark):
    vectors = 2**29 + np.random.default_rng(1).integers(0, 3, (100, 3))
    df = table(spark, enumerate(vectors.tolist()))
    actual = top_k(df.filter("vec_id = 0"), df, 30)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        brute_force_top_k(vectors, [0], 30, "inner_product")
    )


def test_finer_summaries_give_tighter_lower_bounds():
    a, b = np.random.default_rng(2).normal(size=(2, 200, 50))
    differences = [
        segment_summary(a, length) - segment_summary(b, length)
        for length in (64, 16, 4, 1)
    ]
    bounds = np.array([(difference**2).sum(axis=1) for difference in differences])
    assert (np.diff(bounds, axis=0) > -1e-9).all()
    assert np.allclose(bounds[-1], ((a - b) ** 2).sum(axis=1))


def test_coarse_summaries_alone_prune_most_smooth_vectors():
    random_walks = np.random.default_rng(3).normal(size=(500, 64)).cumsum(axis=1)
    vectors = Vectors.of(np.arange(500), random_walks)
    coarse = vectors._replace(summaries=vectors.summaries[:-1])
    distances = ((random_walks[:, None] - random_walks) ** 2).sum(axis=2)
    kth_distances = np.sort(distances)[:, 10]
    candidate_mask = TileSearch(10, "squared_distance", True).survivors(
        coarse, coarse, -kth_distances
    )
    assert (
        candidate_mask[distances <= kth_distances[:, None]].all()
        and candidate_mask.mean() < 0.1
    )


def test_handles_edge_case_rows(spark):
    vectors = [
        (1, [1.0, 0.5]),
        (2, [0.5]),
        (2, [0.5]),
        (3, [-0.01, 1.0, 9.0]),
        (4, []),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [math.inf, 1.0]),
        (9, [1e30, 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = table(spark, vectors, "float").withColumn(
        "embedding", quantize("embedding", 4)
    )
    df = with_conflicting_columns(df)
    actual = top_k(df.filter("vec_id in (1, 5, 7)"), df, 20)
    assert collect_sorted_rows(actual) == [(1, 1, 2, 8), (1, 2, 3, 4), (1, 3, 4, 0)]
    empty_df = table(spark, [])
    assert (
        collect_sorted_rows(top_k(df, empty_df, 3))
        == collect_sorted_rows(top_k(empty_df, df, 3))
        == []
    )
