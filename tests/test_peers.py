"""Test the ticker co-mention graph on worst-case inputs: long chains and market-wide articles."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tickertone.operators import peers
from tickertone.session import materialize


def make_listings(spark, articles):
    rows = [
        (str(i), ticker) for i, tickers in enumerate(articles) for ticker in tickers
    ]
    return peers.build_article_ticker_pairs(
        make_df(spark, "article_id string, ticker string", rows)
    )


def random_articles(seed):
    rng = random.Random(seed)
    tickers = [f"T{i}" for i in range(60)]
    return [
        rng.sample(tickers, size) for size in [25, 12] + rng.choices([1, 2, 2, 3], k=70)
    ]


def count_cooccurrences(articles):
    return Counter(
        pair for tickers in articles for pair in combinations(sorted(tickers), 2)
    )


def test_comention_counts_are_exact_when_articles_are_split_into_blocks(spark):
    articles = random_articles(0) * 2
    article_counts = Counter(ticker for tickers in articles for ticker in tickers)
    expected = [
        (
            a,
            b,
            shared_count,
            shared_count / (article_counts[a] + article_counts[b] - shared_count),
        )
        for (a, b), shared_count in count_cooccurrences(articles).items()
    ]
    assert_same_rows(
        peers.count_comentions(make_listings(spark, articles), block_tickers=2),
        expected,
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_naive_union_find(spark, seed):
    articles = random_articles(seed)
    components = {
        ticker: {ticker} for tickers in [*articles, ["alone"]] for ticker in tickers
    }
    for (a, b), shared_count in count_cooccurrences(articles).items():
        if shared_count >= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    tickers = make_df(spark, "ticker string", [(ticker,) for ticker in components])
    result = peers.find_connected_components(
        tickers, peers.build_comention_edges(make_listings(spark, articles))
    )
    assert_same_rows(
        result,
        [
            (ticker, min(members), len(members))
            for ticker, members in components.items()
        ],
    )


def test_long_chain_forms_single_component(spark):
    tickers = [f"T{i:03d}" for i in range(400)]
    random.Random(6).shuffle(tickers)
    edges = make_df(
        spark, "a string, b string", zip(tickers, tickers[1:], strict=False)
    )
    components = peers.find_connected_components(
        make_df(spark, "ticker string", zip(tickers)), edges
    )
    assert collect_sorted_rows(components.drop("ticker").distinct()) == [("T000", 400)]


def test_market_wide_articles_and_skewed_ticker_do_not_cause_pair_explosion(spark):
    market_tickers = [f"T{i}" for i in range(3000)]
    articles = [market_tickers, market_tickers] + [
        ["BUSY", ticker] for ticker in market_tickers
    ]
    edges = peers.build_comention_edges(make_listings(spark, articles))
    assert edges.count() <= len(market_tickers)
    assert collect_sorted_rows(
        edges.agg(F.count_distinct("a"), F.count_distinct("b"))
    ) == [(2999, 1)]


def test_intermediate_row_counts_stay_linear_when_tickers_share_many_articles(
    spark, monkeypatch
):
    row_counts = []

    def materialize_and_count(df):
        materialized = materialize(df)
        row_counts.append(materialized.count())
        return materialized

    sector = [f"T{i}" for i in range(100)]
    articles = [
        [*sector[: n % 100], *sector[n % 100 + 1 :], f"GUEST{n}"] for n in range(200)
    ]
    articles += [[f"GUEST{n}", "HOST"] for n in range(200)]
    article_ticker_pairs = make_listings(spark, articles)
    monkeypatch.setattr(peers, "materialize", materialize_and_count)
    assert peers.build_comention_edges(article_ticker_pairs).count() < 200
    assert max(row_counts) <= 2 * sum(map(len, articles))
