"""Jobs that analyze news: price impact, publishers and duplicate stories."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import articles, news_impact, profiles, stories
from tickertone.plans.workspace import Workspace
from tickertone.session import materialize
from tickertone.settings import DEFAULT_SETTINGS, Settings
from tickertone.sources.stores import overwrite_date_partitions


def _compute_price_reactions(workspace: Workspace, *columns: str) -> DataFrame:
    scored = workspace.scored_news().select(
        "seq", "ticker", "timestamp", "compound", *columns
    )
    return news_impact.compute_price_reaction(
        materialize(scored), workspace.table("market_quotes")
    )


def news_price_reaction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each headline's sentiment score and the price change over the next five minutes."""
    return _compute_price_reactions(Workspace(spark, data_dir, settings))


def publisher_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare publishers by headline count, average sentiment and directional hit rate."""
    workspace = Workspace(spark, data_dir, settings)
    return news_impact.publisher_scorecard(
        _compute_price_reactions(workspace, "publisher")
    )


def sentiment_lead_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute lead-lag correlations between per-minute news sentiment and price returns."""
    workspace = Workspace(spark, data_dir, settings)
    return news_impact.compute_lead_lag_correlations(
        workspace.scored_news(), workspace.table("market_quotes")
    )


def daily_ticker_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate prices and sentiment by ticker and day, overwriting the affected date partitions."""
    workspace = Workspace(spark, data_dir, settings)
    summary = news_impact.daily_summary(
        workspace.table("market_quotes"), workspace.scored_news()
    )
    return overwrite_date_partitions(summary, workspace.output("daily_summary"), "day")


def decayed_sentiment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Smooth each ticker's sparse news sentiment with an exponentially weighted moving average."""
    return news_impact.decayed_sentiment(
        Workspace(spark, data_dir, settings).scored_news()
    )


def syndicated_stories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find headlines syndicated across outlets, which are counted multiple times in a signal."""
    return stories.find_syndicated_headlines(
        Workspace(spark, data_dir, settings).table("market_news")
    )


def article_sightings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each article's poll history, including edits and tickers dropped by deduplication."""
    return articles.summarize_articles(Workspace(spark, data_dir, settings).sightings())


def approx_story_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct article counts by ticker, publisher and day."""
    return profiles.estimate_story_counts(
        Workspace(spark, data_dir, settings).table("market_news")
    )
