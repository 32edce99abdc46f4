"""Test that approximate quantiles and distinct counts stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from tests.builders import at, read_rows
from tests.compare import assert_same_rows, collect_records, collect_sorted_rows
from tickertone.operators import profiles
from tickertone.plans import news, quality


def assert_close_quantiles(estimates, quotes):
    values_by_ticker = defaultdict(list)
    for row in quotes:
        if None not in (row["ticker"], row["momentum_pct"]) and math.isfinite(
            row["momentum_pct"]
        ):
            values_by_ticker[row["ticker"]].append(row["momentum_pct"])
    assert sorted(row["ticker"] for row in estimates) == sorted(values_by_ticker)
    for row in estimates:
        values = sorted(values_by_ticker[row["ticker"]])
        assert (row["quote_count"], row["clamped"]) == (
            len(values),
            sum(abs(v) > 5 for v in values),
        )
        for name, quantile in profiles.QUANTILES.items():
            assert row[name] in values
            assert bisect_left(values, row[name]) <= (quantile + 0.01) * len(values) + 1
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.01) * len(values) - 1
            )


def test_momentum_quantiles_on_edge_cases(spark, awkward_dir):
    estimates = collect_records(quality.approx_momentum_quantiles(spark, awkward_dir))
    assert_close_quantiles(estimates, read_rows(awkward_dir, "market_quotes"))


def test_momentum_quantiles_for_ticker_spanning_many_partitions(spark):
    momentum = (F.randn(1) * 4 + F.col("id") / 20_000).alias("momentum_pct")
    quotes = spark.range(0, 100_000, 1, 16).select(F.lit("A").alias("ticker"), momentum)
    assert_close_quantiles(
        collect_records(profiles.estimate_momentum_quantiles(quotes)),
        collect_records(quotes),
    )


def test_small_story_counts_are_exact(spark, awkward_dir):
    links_by_group = defaultdict(list)
    for row in read_rows(awkward_dir, "market_news"):
        day = row["timestamp"] and row["timestamp"].date().isoformat()
        group_keys = {
            "ticker": row["ticker"],
            "publisher": row["publisher"],
            "day": day,
            "all": "all",
        }
        for level, key in group_keys.items():
            if row["link"] and key is not None:
                links_by_group[level, key].append(row["link"])
    expected = [
        (*group, len(links), len(set(links))) for group, links in links_by_group.items()
    ]
    assert_same_rows(news.approx_story_counts(spark, awkward_dir), expected)


def test_large_story_counts_are_within_tolerance_and_ignore_duplicates(spark):
    records = spark.range(150_000).select(
        F.lit("A").alias("ticker"),
        F.lit("Wire").alias("publisher"),
        F.lit(at("10:00")).alias("timestamp"),
        F.col("id").cast("string").alias("link"),
    )
    estimates = collect_sorted_rows(
        profiles.estimate_story_counts(records.coalesce(1)).select("stories")
    )
    assert all(
        abs(story_count - 150_000) < 0.03 * 150_000 for (story_count,) in estimates
    )
    assert (
        collect_sorted_rows(
            profiles.estimate_story_counts(records.union(records)).select("stories")
        )
        == estimates
    )
