"""Transform polled article lists into news records.

Each poll returns a ticker's latest articles as JSON, so most articles appear in many polls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickertone.functions.columns import with_pushdown_barrier
from tickertone.functions.json_text import parse_json
from tickertone.operators.keyed import first_per_key
from tickertone.schemas import ARTICLE_SCHEMA, NEWS_SCHEMA, TEXT, record

SIGHTING_ORDER = ("polled_at", "seq", "pos")

_LISTED_ARTICLE_SCHEMA = record(ARTICLE_SCHEMA, content=ARTICLE_SCHEMA)


def flatten_articles(polls: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Explode each poll into one row per article, filling missing fields with defaults.

    If an article is nested under `content`, only the nested fields are read. A poll whose payload
    is not a JSON array yields no rows, or one row with a null `pos` if `keep_unreadable` is set.
    """
    parsed_articles = F.col("_listed")
    poll_cols = ("seq", "ticker", "polled_at")
    exploded = (
        polls.select(
            *poll_cols, with_pushdown_barrier(_listed=_parse_json_array("articles"))
        )
        .select(
            *poll_cols,
            parsed_articles.isNull().alias("_unreadable"),
            F.posexplode_outer(parsed_articles),
        )
        .filter(
            F.col("col").isNotNull() | (F.col("_unreadable") & F.lit(keep_unreadable))
        )
    )

    def get_field(path: str) -> Column:
        is_nested = F.col("col.content").isNotNull()
        return F.when(is_nested, F.col(f"col.content.{path}")).otherwise(
            F.col(f"col.{path}")
        )

    return exploded.select(
        "seq",
        "pos",
        "ticker",
        "polled_at",
        F.nullif(get_field("id"), F.lit("")).alias("article_id"),
        F.coalesce(get_field("title"), F.lit("")).alias("headline"),
        F.coalesce(get_field("summary"), F.lit("")).alias("summary"),
        F.coalesce(get_field("provider.displayName"), F.lit("unknown")).alias(
            "publisher"
        ),
        F.coalesce(get_field("canonicalUrl.url"), F.lit("")).alias("link"),
    )


def _parse_json_array(json_col: str) -> Column:
    """Parse a JSON array of articles, returning null for elements that are not objects.

    A single invalid element fails the whole parse, so such arrays fall back to per-element parsing.
    That strips the quotes from string elements, which can make them look like objects. Real objects
    are therefore identified from a masked copy in which no string starts with a brace.
    """
    string_array_type = ArrayType(TEXT)
    parsed_per_element = F.zip_with(
        parse_json(json_col, string_array_type),
        parse_json(
            F.regexp_replace(json_col, r'"(?=\{|\\u007[bB])', '"_'), string_array_type
        ),
        lambda element, masked: F.when(
            masked.startswith("{"), F.from_json(element, _LISTED_ARTICLE_SCHEMA)
        ),
    )
    return F.coalesce(
        parse_json(json_col, ArrayType(_LISTED_ARTICLE_SCHEMA)), parsed_per_element
    )


def article_key() -> Column:
    """Build the deduplication key: the article id across tickers, or ticker and headline if null."""
    is_missing_id = F.col("article_id").isNull()
    fallback_cols = [
        F.when(is_missing_id, F.col(name)).alias(name)
        for name in ("ticker", "headline")
    ]
    return F.struct(F.col("article_id").alias("id"), *fallback_cols)


def deduplicate_articles(articles: DataFrame) -> DataFrame:
    """Each article's first sighting. The rows of unreadable polls all pass through."""
    keys = {
        "_article": article_key(),
        "_poll": F.when(F.col("pos").isNull(), F.col("seq")),
    }
    return first_per_key(articles.withColumns(keys), list(keys), SIGHTING_ORDER).drop(
        *keys
    )


def to_news_records(articles: DataFrame) -> DataFrame:
    """Convert articles to news records with `seq` and `pos`, using the poll time as `timestamp`."""
    return articles.withColumnRenamed("polled_at", "timestamp").select(
        "seq", "pos", *NEWS_SCHEMA.names
    )


def summarize_articles(articles: DataFrame) -> DataFrame:
    """Return each article id's first and last occurrence and its poll, ticker and headline counts."""
    article_stats = (
        articles.dropna(subset="article_id")
        .groupBy("article_id")
        .agg(
            F.min(F.struct(*SIGHTING_ORDER, "ticker")).alias("first"),
            F.max(F.struct(*SIGHTING_ORDER, "headline")).alias("last"),
            F.count_distinct("seq").alias("polls"),
            F.count_distinct("ticker").alias("tickers"),
            F.count_distinct("headline").alias("headlines"),
        )
    )
    return article_stats.select(
        "article_id",
        F.col("first.polled_at").alias("first_seen"),
        F.col("first.ticker").alias("first_ticker"),
        F.col("last.polled_at").alias("last_seen"),
        F.col("last.headline").alias("last_headline"),
        "polls",
        "tickers",
        "headlines",
    )
