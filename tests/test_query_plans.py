"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df
from tests.compare import collect_sorted_rows
from tickertone.operators.asof import MAX_PRICE_AGE, prefilter_facts, attach_prices
from tickertone.operators.keyed import lookup_join
from tickertone.plans import (
    backtest,
    dashboard,
    history,
    ingest,
    messages,
    news,
    quality,
    scoring,
)
from tickertone.plans.signals import compute_signals_from_archive, tumbling_signals
from tickertone.plans.workspace import Workspace
from tickertone.schemas import EVENT_SCHEMA
from tickertone.settings import DEFAULT_SETTINGS, Settings


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def untruncated_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 1000)


def test_signals_plan_has_two_shuffles_column_pruning_and_no_join_sort_or_udf(
    spark, awkward_dir
):
    plan = get_physical_plan(
        compute_signals_from_archive(Workspace(spark, awkward_dir, DEFAULT_SETTINGS))
    )
    assert plan.count("Exchange") == 2
    assert not re.search("Join|Python|Sort", plan)
    assert plan.count("PushedFilters: [IsNotNull(ticker), IsNotNull(timestamp)]") == 2
    assert not re.search("ReadSchema: .*(summary|volume|link)", plan)


@pytest.mark.parametrize(
    ("job", "step", "times"),
    [
        (messages.read_signals, "from_json", 1),
        (scoring.headline_summary_conflicts, "regexp_extract_all", 2),
        (scoring.evaluate_scorer, "regexp_extract_all", 1),
        (scoring.token_valences, "regexp_extract_all", 1),
        (tumbling_signals, "regexp_extract_all", 1),
    ],
)
def test_text_is_parsed_once_per_column(spark, awkward_dir, job, step, times):
    assert get_physical_plan(job(spark, awkward_dir)).count(f"{step}(") == times


@pytest.mark.parametrize(
    "job",
    [
        backtest.signal_weight_sweep,
        history.latest_signal,
        news.news_price_reaction,
        news.sentiment_lead_lag,
        quality.momentum_audit,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, awkward_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(job(spark, awkward_dir))
    )


def test_rank_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(history.top_signals(spark, awkward_dir)),
    )


def test_watchlist_and_buffer_filters_are_pushed_down(spark, awkward_dir):
    settings = Settings(watchlist=("AAA", "BBB"), buffer_size=10)
    assert "In(ticker" in get_physical_plan(
        ingest.watched_bars(spark, awkward_dir, settings)
    )
    assert "GreaterThanOrEqual(seq" in get_physical_plan(
        dashboard.recent_signals(spark, awkward_dir, settings)
    )


def test_unmatched_quotes_are_filtered_before_shuffle(spark):
    times = [at("09:55:30"), at("10:05:10"), at("15:00"), at("10:00", 11)]
    rows = [(1, ticker, time, 1.0, 1.0, 1.0, 1.0) for ticker in "AB" for time in times]
    quotes = make_df(spark, "market_quotes", rows)
    events = make_df(spark, EVENT_SCHEMA, [("A", at("10:00:30"))])
    filtered_quotes = prefilter_facts(quotes, events, "timestamp", MAX_PRICE_AGE)
    assert collect_sorted_rows(filtered_quotes.select(EVENT_SCHEMA.names)) == [
        ("A", times[0])
    ]
    plan = get_physical_plan(
        attach_prices(events, quotes, "timestamp", {"price": timedelta(0)})
    )
    assert re.search(r"(?s)Sort.*Exchange.*BroadcastHashJoin[^\n]*LeftSemi", plan)


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 64)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(0, 120_000, 1, 8).withColumn("key", key)
    joined = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
        F.max("count"), F.sum("id")
    )
    assert joined.collect()[0][0] == 40_000
    assert "skew=true" in get_physical_plan(joined)
