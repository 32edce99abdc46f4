"""Test ordered operators against pure-Python references, with and without skewed-key slicing."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tickertone.functions.times import MINUTE
from tickertone.operators.asof import asof_join, attach_prices
from tickertone.operators.ordered import (
    MIN_SLICE_ROWS_SETTING,
    find_runs,
    compute_median_bounds,
    slice_skewed_keys,
    with_preceding_aggregate,
)

SCHEMA = "key string, place bigint, value bigint"


@pytest.fixture(params=[3, 40, 10_000], ids=["tiny slices", "some slices", "uncut"])
def any_slices(request, configure):
    configure(MIN_SLICE_ROWS_SETTING, request.param)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    keys = ["hot"] * 6 + ["warm"] * 2 + ["a", "b"]
    skewed_rows = [
        (rng.choice(keys), pos, rng.choice([1, 1, 1, 2, 3])) for pos in range(-200, 400)
    ]
    return sorted(
        skewed_rows + [("flat", pos, 7) for pos in range(150)] + [("single", 0, 1)]
    )


def test_skewed_key_is_split_into_balanced_ordered_slices(spark, configure):
    configure(MIN_SLICE_ROWS_SETTING, 1000)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key")
    skewed_df = spark.range(90_000).select(key, F.lit(at("10:00")).alias("time"), "id")
    sliced = slice_skewed_keys(skewed_df, ["key"], ["time", "id"]).rows.filter(
        "key = -1"
    )
    slice_stats = (
        sliced.groupBy("_slice").agg(F.min("id"), F.max("id"), F.count("*")).collect()
    )
    bounds = [bound for _, low, high, _ in sorted(slice_stats) for bound in (low, high)]
    assert bounds == sorted(bounds)
    assert max(stats[3] for stats in slice_stats) < 90_000 / 12


def test_uniform_keys_are_not_sliced(spark, configure):
    configure(MIN_SLICE_ROWS_SETTING, 1000)
    uniform_df = spark.range(50_000).withColumn("key", F.col("id") % 500)
    assert slice_skewed_keys(uniform_df, ["key"], ["id"]) is None


@pytest.mark.parametrize(
    ("combine", "plain"), [(F.sum, sum), (F.max, max)], ids=["sum", "max"]
)
def test_preceding_aggregate_matches_reference(spark, rows, any_slices, combine, plain):
    expected = []
    for key, pos, value in rows:
        preceding = [v for k, p, v in rows if k == key and p < pos]
        expected.append((key, pos, value, plain(preceding) if preceding else None))
    result = with_preceding_aggregate(
        make_df(spark, SCHEMA, rows), ["key"], ["place"], combine, "value", "out"
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("shortest", [1, 3])
def test_find_runs_matches_reference(spark, rows, any_slices, shortest):
    all_runs = [list(run) for _, run in groupby(rows, key=lambda row: (row[0], row[2]))]
    expected = [
        (r[0][0], r[0][1], r[-1][1], len(r)) for r in all_runs if len(r) >= shortest
    ]
    runs = find_runs(
        make_df(spark, SCHEMA, rows),
        ["key"],
        ["place"],
        lambda previous, current: previous["value"] == current["value"],
        F.col("length") >= shortest,
    )
    assert_same_rows(
        runs.select("key", "first.place", "last.place", "length"), expected
    )


def test_median_bounds_match_reference(spark, any_slices):
    rng = random.Random(8)
    values = {
        f"n{size}": [rng.randint(0, 90) for _ in range(size)]
        for size in (1, 2, 7, 200, 301)
    }
    values["halves"] = [1, 1, 5, 5]
    counts = [
        (key, *entry)
        for key, sample in values.items()
        for entry in Counter(sample).items()
    ]
    histogram = make_df(spark, "key string, value bigint, count bigint", counts)
    expected = [
        (k, statistics.median_low(v), statistics.median_high(v))
        for k, v in values.items()
    ]
    assert_same_rows(compute_median_bounds(histogram, ["key"], "value"), expected)


@pytest.mark.parametrize(
    ("inclusive", "expected"),
    [
        (True, [None, "tie", "tie", None, None]),
        (False, [None, None, "tie", None, None]),
    ],
)
def test_asof_join_boundaries_and_tie_breaking(spark, inclusive, expected):
    facts = [("A", at("10:00"), 2, "tie"), ("A", at("10:00"), 1, "lost")]
    event_times = ["09:59:59.999999", "10:00", "10:05", "10:05:00.000001"]
    events = [(seq, "A", at(time_str)) for seq, time_str in enumerate(event_times)] + [
        (9, "B", at("10:01"))
    ]
    joined = asof_join(
        make_df(spark, "seq bigint, ticker string, timestamp timestamp", events),
        make_df(
            spark, "ticker string, timestamp timestamp, seq bigint, name string", facts
        ),
        "fact",
        5 * MINUTE,
        inclusive=inclusive,
    )
    assert [
        name for _, name in collect_sorted_rows(joined.select("seq", "fact.name"))
    ] == expected


@pytest.mark.parametrize(
    "seconds", [0, 20], ids=["on whole minutes", "between minutes"]
)
def test_attach_prices_matches_brute_force_lookup(spark, any_slices, seconds):
    rng = random.Random(seconds)
    quotes = [
        (
            seq,
            rng.choice("AAB"),
            at("10:00") + timedelta(seconds=20 * rng.randint(0, 90)),
            close,
        )
        for seq, close in enumerate(
            rng.choices([0.0, None, *map(float, range(1, 9))], k=50)
        )
    ]
    start = at("09:55") + timedelta(seconds=seconds)
    events = [
        (ticker, start + minute * MINUTE) for ticker in "ABC" for minute in range(45)
    ]

    def get_price(ticker, time):
        valid_quotes = [(t, s, c) for s, k, t, c in quotes if k == ticker and c]
        return max(
            (q for q in valid_quotes if time - 5 * MINUTE <= q[0] < time),
            default=[None],
        )[-1]

    result = attach_prices(
        make_df(spark, "ticker string, at timestamp", events),
        make_df(
            spark,
            "seq bigint, ticker string, timestamp timestamp, close double",
            quotes,
        ),
        "at",
        {"now": 0 * MINUTE, "later": 3 * MINUTE},
    )
    assert_same_rows(
        result,
        [(k, t, get_price(k, t), get_price(k, t + 3 * MINUTE)) for k, t in events],
    )
