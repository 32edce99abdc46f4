"""Data quality jobs that validate the price feed before it is used for signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import profiles, quote_checks
from tickertone.plans.workspace import Workspace
from tickertone.session import materialize
from tickertone.settings import DEFAULT_SETTINGS, Settings
from tickertone.sources.stores import write_partitioned_snapshots


def validate_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split the archived quotes into clean and quarantine tables, and return the rule violations."""
    workspace = Workspace(spark, data_dir, settings)
    quotes = workspace.table("market_quotes")
    checked = quote_checks.with_rule_violations(
        quotes, materialize(quote_checks.find_duplicate_keys(quotes))
    )
    checked = checked.withColumn(
        "table", F.when(F.isnull("rules"), "clean").otherwise("quarantine")
    )
    _, invalid = write_partitioned_snapshots(
        checked, workspace.output("checked_quotes"), "table", ["clean", "quarantine"]
    )
    return invalid.select("seq", F.explode("rules").alias("rule"), "ticker")


def momentum_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find quotes whose momentum is inconsistent with the previous close as of their timestamp."""
    workspace = Workspace(spark, data_dir, settings)
    return quote_checks.find_momentum_mismatches(
        workspace.table("market_quotes"), workspace.table("previous_closes")
    )


def watchlist_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the watchlist with the polls to find missing, unexpected and misspelt tickers."""
    workspace = Workspace(spark, data_dir, settings)
    polls = workspace.table("price_bars"), workspace.table("news_polls")
    return quote_checks.watchlist_coverage(workspace.watchlist(), *polls)


def quote_feed_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find feed outages per ticker, excluding normal polling intervals and overnight gaps."""
    return quote_checks.find_feed_gaps(
        Workspace(spark, data_dir, settings).table("market_quotes")
    )


def stale_quote_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find runs of consecutive quotes that repeat the same bar, leaving signals with a stale price."""
    return quote_checks.find_stale_runs(
        Workspace(spark, data_dir, settings).table("market_quotes")
    )


def approx_momentum_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate momentum quantiles per ticker to assess the signal formula's clamp bounds."""
    workspace = Workspace(spark, data_dir, settings)
    return profiles.estimate_momentum_quantiles(
        workspace.table("market_quotes"), settings.formula
    )
