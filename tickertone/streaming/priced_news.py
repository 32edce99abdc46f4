"""Streaming as-of join of headlines to quotes.

Each headline is written immediately, and again if a better matching quote arrives. A stream-stream
outer join would delay every headline until the watermark passes, and would match it with all of
its ticker's recent quotes instead of only the latest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.operators.asof import MAX_PRICE_AGE, asof_join
from tickertone.operators.keyed import last_per_key
from tickertone.schemas import SEQUENCE_SCHEMA, DOUBLE, EVENT_SCHEMA, TEXT, TIME, record
from tickertone.sources.stores import AppendTable
from tickertone.streaming.ledger import HourlyPartitionedTable
from tickertone.streaming.runner import StreamRun, start_fan_out

_HEADLINE_SCHEMA = record(SEQUENCE_SCHEMA, EVENT_SCHEMA, compound=DOUBLE)
_PRICE_SCHEMA = record(close=DOUBLE, momentum_pct=DOUBLE)
_QUOTE_SCHEMA = record(SEQUENCE_SCHEMA, EVENT_SCHEMA, _PRICE_SCHEMA)
_FEED_RECORD_SCHEMA = record(_HEADLINE_SCHEMA, _PRICE_SCHEMA, feed=TEXT)


def open_priced_news_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the table of priced headlines, which has one row per version of each headline."""
    schema = record(
        _HEADLINE_SCHEMA, record(quoted_at=TIME), _PRICE_SCHEMA, written_at=TIME
    )
    return AppendTable(spark, path, schema)


def read_latest_headlines(table: AppendTable) -> DataFrame:
    """Return the latest version of each headline."""
    return last_per_key(table.read(), ["seq"], ["written_at"]).drop("written_at")


def start_priced_news(
    quotes: DataFrame, scored_news: DataFrame, table: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Write each headline with its as-of quote, regardless of how late either arrives."""
    headlines = scored_news.select(*_HEADLINE_SCHEMA.names, F.lit("news").alias("feed"))
    prices = quotes.select(*_QUOTE_SCHEMA.names, F.lit("quotes").alias("feed"))
    state_table = HourlyPartitionedTable(
        quotes.sparkSession,
        f"{run.checkpoint}/records",
        _FEED_RECORD_SCHEMA,
        "timestamp",
    )

    def write_batch(batch_df: DataFrame, delivery_id: str) -> None:
        updates_df = _reprice_headlines(
            batch_df, state_table.around(batch_df, MAX_PRICE_AGE)
        )
        table.append(
            updates_df.withColumn("written_at", F.current_timestamp()), delivery_id
        )

    records = headlines.unionByName(prices, allowMissingColumns=True)
    return start_fan_out(records, [write_batch, state_table.append], run)


def _reprice_headlines(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Price the headlines in `batch_df`, and reprice those in `state_df` that match a new quote."""
    batch_df = batch_df.withColumn("is_new", F.lit(True))
    records = batch_df.unionByName(state_df, allowMissingColumns=True)
    headlines = records.filter(F.col("feed") == "news").select(
        *_HEADLINE_SCHEMA.names, "is_new"
    )
    quotes = records.filter(F.col("feed") == "quotes").select(
        *_QUOTE_SCHEMA.names, "is_new"
    )
    return (
        asof_join(headlines, quotes, "quote", MAX_PRICE_AGE)
        .filter(F.col("is_new") | F.col("quote.is_new"))
        .select(
            *_HEADLINE_SCHEMA.names,
            F.col("quote.timestamp").alias("quoted_at"),
            *[f"quote.{name}" for name in _PRICE_SCHEMA.names],
        )
    )
