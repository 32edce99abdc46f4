"""Jobs that analyze the graph of tickers co-mentioned in news articles."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import peers
from tickertone.operators.windows import mean_score_agg
from tickertone.plans.workspace import Workspace
from tickertone.session import materialize
from tickertone.settings import DEFAULT_SETTINGS, Settings


def ticker_comentions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the shared articles for each pair of co-mentioned tickers."""
    return peers.count_comentions(
        peers.build_article_ticker_pairs(
            Workspace(spark, data_dir, settings).sightings()
        )
    )


def ticker_news_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group tickers into connected components, where an edge requires two or more shared articles."""
    workspace = Workspace(spark, data_dir, settings)
    edges = peers.build_comention_edges(
        peers.build_article_ticker_pairs(workspace.sightings())
    )
    return peers.find_connected_components(
        workspace.table("news_polls").select("ticker").distinct(), edges
    )


def sentiment_spillover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propagate sentiment over the co-mention graph to supplement tickers with little coverage."""
    workspace = Workspace(spark, data_dir, settings)
    polled_articles = materialize(
        workspace.sightings().select("ticker", "article_id", "headline").distinct()
    )
    scored = workspace.scorer.score(
        polled_articles.select("ticker", "headline").distinct(), "headline"
    )
    ticker_sentiment = scored.groupBy("ticker").agg(
        mean_score_agg("compound").alias("own_sentiment")
    )
    return peers.propagate_sentiment(
        ticker_sentiment, peers.build_article_ticker_pairs(polled_articles)
    )
