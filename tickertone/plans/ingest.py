"""Jobs that turn raw polls into quotes, news and bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.times import utc_date
from tickertone.operators import articles, quotes, stories
from tickertone.operators.messages import decode_news
from tickertone.operators.ordered import split_by_range
from tickertone.plans.workspace import Workspace
from tickertone.schemas import NEWS_SCHEMA, QUOTE_SCHEMA
from tickertone.session import materialize
from tickertone.settings import DEFAULT_SETTINGS, Settings
from tickertone.sources.stores import DatePartitionedTable, collect_distinct_dates


def publish_quotes(workspace: Workspace) -> DataFrame:
    """Publish and return quotes from the stored bar polls, reporting polls with no complete bar."""
    polls = materialize(
        quotes.select_best_bar_per_poll(
            workspace.watched(workspace.table("price_bars"))
        )
    )
    workspace.report(
        "polls_without_quote", polls.filter(~F.col("complete")).select(*quotes.POLL_KEY)
    )
    published = quotes.bars_to_quotes(
        polls.filter("complete"), workspace.table("previous_closes")
    )
    workspace.target_topic("quote").publish(published, QUOTE_SCHEMA)
    return published


def publish_news(workspace: Workspace) -> DataFrame:
    """Publish the news of all stored article polls, report unreadable polls, and return it."""
    polls = workspace.watched(workspace.text_table("news_polls"))
    polled_articles = articles.flatten_articles(polls, keep_unreadable=True)
    deduplicated = materialize(articles.deduplicate_articles(polled_articles))
    is_malformed = F.col("pos").isNull()
    workspace.report(
        "unreadable_polls",
        deduplicated.filter(is_malformed).select("seq", "ticker", "polled_at"),
    )
    published = articles.to_news_records(deduplicated.filter(~is_malformed))
    workspace.target_topic("news").publish(
        published, NEWS_SCHEMA, identity=["seq", "pos"]
    )
    return published


def ingest_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish a quote for each bar poll of a watchlist ticker.

    The quote is the poll's latest complete bar, with momentum relative to the previous close. Polls
    without a complete bar are reported and skipped. Publishing is idempotent.
    """
    return publish_quotes(Workspace(spark, data_dir, settings))


def ingest_news(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the first occurrence of each article listed under a watchlist ticker.

    Articles are deduplicated by ID across tickers, so a shared article goes to the ticker polled first.
    Polls with an unparseable article list are reported and skipped. Publishing is idempotent.
    """
    return publish_news(Workspace(spark, data_dir, settings))


def watched_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the polled bars for tickers on the watchlist."""
    workspace = Workspace(spark, data_dir, settings)
    return workspace.watched(workspace.table("price_bars"))


def complete_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the polled bars with no missing price or volume, which are eligible to become quotes."""
    return quotes.filter_complete_bars(
        Workspace(spark, data_dir, settings).table("price_bars")
    )


def latest_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest complete bar from each poll of a watchlist ticker."""
    polls = quotes.select_best_bar_per_poll(watched_bars(spark, data_dir, settings))
    return polls.filter("complete").drop("complete")


def bar_momentum(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the previous close and momentum for each quote, without publishing."""
    previous_closes = Workspace(spark, data_dir, settings).table("previous_closes")
    bars = quotes.with_momentum(latest_bars(spark, data_dir, settings), previous_closes)
    return bars.select(
        *quotes.POLL_KEY, "session_date", "close", "prev_close", "momentum_pct"
    )


def distinct_articles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return news records deduplicated across all polled tickers, without publishing."""
    polled_articles = Workspace(spark, data_dir, settings).sightings()
    return articles.to_news_records(articles.deduplicate_articles(polled_articles))


def flatten_articles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explode each polled article list into one normalized row per article."""
    return Workspace(spark, data_dir, settings).sightings()


def merge_news_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge archived, streamed and polled news into one table, deduplicated by ticker and story.

    The earliest record of each story is kept, so the merge is idempotent and order-independent.
    """
    workspace = Workspace(spark, data_dir, settings)
    polled_articles = articles.flatten_articles(
        workspace.watched(workspace.text_table("news_polls"))
    )
    sources = {
        "archive": workspace.table("market_news"),
        "topic": materialize(decode_news(workspace.messages("news"))),
        "polls": materialize(
            articles.to_news_records(articles.deduplicate_articles(polled_articles))
        ),
    }
    batches = [
        stories.tag_news_source(sources[name], name, rank)
        for rank, name in enumerate(sources)
    ]
    table = DatePartitionedTable(
        spark, workspace.output("news"), batches[0].schema, "news_date"
    )
    for batch in batches:
        affected_dates = collect_distinct_dates(
            stories.find_matching_stories(table.read(), batch), "news_date"
        )
        table.merge(batch, stories.earliest_per_story, affected_dates)
    return table.read().select("origin", *NEWS_SCHEMA.names)


def upsert_bar_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert bar polls in batches into a table with one row per ticker and bar timestamp.

    The most recently polled complete version is kept, regardless of how the polls are batched.
    """
    workspace = Workspace(spark, data_dir, settings)
    bars = workspace.table("price_bars").withColumn("bar_date", utc_date("bar_ts"))
    table = DatePartitionedTable(
        spark, workspace.output("bars"), bars.schema, "bar_date"
    )
    for batch in split_by_range(bars, "seq", settings.loads):
        table.merge(batch, quotes.settled_bars)
    return table.read().select(
        "ticker", "bar_ts", "session_date", "polled_at", *quotes.BAR_VALUE_COLUMNS
    )


def resample_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resample deduplicated one-minute bars to the signal window duration and add momentum."""
    workspace = Workspace(spark, data_dir, settings)
    deduplicated = quotes.settled_bars(workspace.table("price_bars"))
    return quotes.resample(
        deduplicated, workspace.table("previous_closes"), settings.window
    )
