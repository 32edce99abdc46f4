"""Deduplicate news stories and detect syndicated headlines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import normalize_text
from tickertone.functions.times import utc_date
from tickertone.operators.keyed import first_per_key, lookup_join
from tickertone.operators.records import filter_valid_events
from tickertone.schemas import NEWS_SCHEMA


def tag_news_source(news: DataFrame, origin: str, rank: int) -> DataFrame:
    """Tag valid news with its source for deduplication. The lower `rank` wins timestamp ties."""
    pos = F.col("pos") if "pos" in news.columns else F.lit(0)
    return filter_valid_events(news).select(
        F.lit(origin).alias("origin"),
        *NEWS_SCHEMA.names,
        F.lit(rank).alias("origin_rank"),
        "seq",
        pos.alias("pos"),
        utc_date("timestamp").alias("news_date"),
    )


def _with_story_key(stories: DataFrame) -> DataFrame:
    link = F.nullif(F.col("link"), F.lit(""))
    story_key = F.struct("ticker", link, F.when(link.isNull(), F.col("headline")))
    return stories.withColumn("_story", story_key)


def earliest_per_story(stories: DataFrame) -> DataFrame:
    """Keep the earliest record per story key: ticker and link, or headline if the link is missing."""
    order_cols = ["timestamp", "origin_rank", "seq", "pos"]
    return first_per_key(_with_story_key(stories), ["_story"], order_cols).drop(
        "_story"
    )


def find_matching_stories(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `stored` records whose story key also appears in `incoming`."""
    incoming_keys = _with_story_key(incoming).select("_story").distinct()
    return lookup_join(
        _with_story_key(stored), incoming_keys, ["_story"], "left_semi"
    ).drop("_story")


def find_syndicated_headlines(news: DataFrame) -> DataFrame:
    """Find headlines published under multiple links for the same ticker and UTC day."""
    return (
        filter_valid_events(news)
        .filter(F.col("link") != "")
        .groupBy(
            "ticker",
            utc_date("timestamp").alias("day"),
            normalize_text("headline").alias("story"),
        )
        .agg(
            F.count_distinct("link").alias("links"),
            F.count("*").alias("records"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.min_by("publisher", F.struct("timestamp", "seq")).alias(
                "first_publisher"
            ),
        )
        .filter(F.when(F.col("links") >= 2, F.col("story")) != "")
    )
