"""Tests for curriculum sampling targets and training positions with time-varying source weights."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_records, collect_sorted_rows
from tests.llm.corpora import documents, with_conflicting_columns
from tickertone.llm.curriculum import Curriculum, assign_round_robin_schedules
from tickertone.llm.rows import word_count


def schedules(spark, *rows):
    return make_df(spark, "source string, weights array<double>", rows)


def make_sized_documents(spark, **sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return make_df(spark, "doc_id long, source string, words long", rows)


def test_iteratively_redistributes_excess_from_capped_sources(spark):
    docs = make_sized_documents(spark, a=[1] * 10, b=[10] * 9, c=[10] * 30, d=[10] * 60)
    weights = schedules(
        spark, ("a", [5.0]), ("b", [2.0]), ("c", [2.0]), ("d", [0.0, 2.0])
    )
    plan_df = Curriculum(weights).plan(docs, F.col("words"))
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max(F.size("positions"))
    )
    expected = [
        ("a", 10, 30.0, 30, 3),
        ("b", 90, 270.0, 270, 3),
        ("c", 300, 1400 / 3, 470, 2),
        ("d", 600, 700 / 3, 230, 1),
    ]
    assert_same_rows(totals_df, expected)


@pytest.mark.parametrize(
    ("weights", "positions"),
    [
        ([3.0], [1 / 8, 3 / 8, 5 / 8, 7 / 8]),
        ([0.0, 1.0], [math.sqrt(eighths / 8) for eighths in (1, 3, 5, 7)]),
        (
            [1.0, 0.0, 0.0, 1.0],
            [(1 - 0.75**0.5) / 3, 1 / 6, 5 / 6, (2 + 0.75**0.5) / 3],
        ),
    ],
    ids=["steady", "rising", "with a pause"],
)
def test_schedules_document_when_cumulative_demand_reaches_its_midpoint(
    spark, weights, positions
):
    mixed_df = Curriculum(schedules(spark, ("a", weights))).mix(
        make_sized_documents(spark, a=[5] * 4), F.col("words")
    )
    assert [row["position"] for row in collect_records(mixed_df)] == pytest.approx(
        positions
    )


def test_training_order_follows_schedules_regardless_of_partitioning(spark, configure):
    rng = random.Random(0)
    docs = make_sized_documents(
        spark, a=rng.choices(range(1, 20), k=3000), b=rng.choices(range(1, 20), k=900)
    )
    curriculum = Curriculum(schedules(spark, ("a", [1.0, 0.0]), ("b", [0.0, 1.0])))
    mixed_rows = collect_records(curriculum.mix(docs, F.col("words")))
    assert [row["position"] for row in mixed_rows] == sorted(
        row["position"] for row in mixed_rows
    )
    total_words = sum(row["words"] for row in mixed_rows)
    for position in (0.25, 0.5, 1.0):
        words_by_source = Counter()
        for row in mixed_rows:
            words_by_source[row["source"]] += row["words"] * (
                row["position"] <= position
            )
        assert words_by_source["b"] == pytest.approx(
            total_words * position**2 / 2, abs=20
        )
        assert words_by_source.total() == pytest.approx(total_words * position, abs=40)

    configure("spark.sql.shuffle.partitions", 17)
    assert (
        collect_records(curriculum.mix(docs.repartition(5), F.col("words")))
        == mixed_rows
    )


def test_round_robin_orders_sources_by_code_point_with_nulls_last(spark):
    docs = documents(
        spark, [(0, "", "", s) for s in ("b", None, "B", "😀", "～", "", "b")]
    )
    assigned_df = assign_round_robin_schedules(docs, [[5], [2], [1]]).select(
        "source", F.get("weights", 0)
    )
    assert dict(collect_sorted_rows(assigned_df)) == {
        "": 5,
        "B": 2,
        "b": 1,
        "～": 5,
        "😀": 2,
        None: 1,
    }


def test_round_robin_continues_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = [*sorted(f"site {i}" for i in range(5000)), None]
    docs = documents(spark, [(0, "", "", source) for source in sources * 2])
    assigned_df = assign_round_robin_schedules(docs, [[5], [2], [1]]).select(
        "source", F.get("weights", 0)
    )
    assert_same_rows(
        assigned_df,
        [(source, (5.0, 2.0, 1.0)[i % 3]) for i, source in enumerate(sources)],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "one\ttwo", "en", None),
        (1, "one\ttwo", "en", None),
        (None, "one two", None, None),
        (2, None, "en", None),
        (3, "", "en", "wordless"),
        (4, "a b c", "en", "unscheduled"),
        (5, "a b c", "en", "broken"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    weights = [(None, [1.0]), ("wordless", [1.0]), ("broken", [None, -1.0, math.nan])]
    curriculum = Curriculum(schedules(spark, *weights))
    plan_df = curriculum.plan(docs, word_count()).select(
        "doc_id", "size", "target", "taken", "slice"
    )
    sampled_rows = [(doc_id, 2, 12.0, 4, "mine") for doc_id in (1, 1, None)]
    skipped_rows = [(2, 0, 12.0), (3, 0, 0.0), (4, 3, 0.0), (5, 3, 0.0)]
    assert_same_rows(
        plan_df, sampled_rows + [(*row, 0, "mine") for row in skipped_rows]
    )
    assert curriculum.mix(docs.limit(0), word_count()).isEmpty()
