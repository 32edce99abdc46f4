"""Lexicon quality checks: accuracy, term usage and coverage."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions import sentiment, text
from tickertone.functions.times import utc_date
from tickertone.operators.keyed import lookup_join
from tickertone.operators.records import create_constant_rows, filter_valid_labels
from tickertone.operators.scoring import LexiconScorer, Scorer

_SCORERS = ("words", "phrases")


def compute_confusion_matrix(labels: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Count manual versus predicted labels, with and without phrases, including zero-count cells."""
    scored = scorer.score_both_ways(filter_valid_labels(labels), "headline", *_SCORERS)
    cell_keys = ["scorer", "label", "predicted"]
    predictions = scored.unpivot("label", list(_SCORERS), "scorer", "compound").select(
        "scorer", "label", sentiment.label(F.col("compound")), F.lit(1)
    )
    cells = [
        F.struct(*map(F.lit, names))
        for names in product(_SCORERS, *[sentiment.LABELS] * 2)
    ]
    zero_counts = create_constant_rows(
        labels.sparkSession, F.inline(F.array(*cells)), F.lit(0)
    )
    grouped = (
        predictions.union(zero_counts).toDF(*cell_keys, "headlines").groupBy(cell_keys)
    )
    label_total = F.sum("headlines").over(Window.partitionBy("scorer", "label"))
    return grouped.agg(F.sum("headlines").alias("headlines")).withColumn(
        "share", F.try_divide("headlines", label_total)
    )


def compute_term_usage(hits: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute hit, headline and ticker counts and mean valence per lexicon term, even if unused."""
    counts = {
        "hits": F.count("*"),
        "headlines": F.count_distinct("seq"),
        "tickers": F.count_distinct("ticker"),
    }
    usage = hits.groupBy("term").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.avg("valence").alias("mean_valence"),
    )
    return (
        lexicon.select("term", "origin")
        .join(usage, "term", "left")
        .fillna(0, list(counts))
    )


def find_unscored_terms(
    news: DataFrame, lexicon: DataFrame, one_in_n: int = 100
) -> DataFrame:
    """Find out-of-vocabulary terms that appear in at least 1 / `one_in_n` of a UTC day's headlines.

    Counts are exact: they are partially aggregated in each task, so a sketch would save little.
    """
    dated_news = news.dropna(subset=["timestamp", "headline"]).withColumn(
        "day", utc_date("timestamp")
    )
    daily_totals = dated_news.groupBy("day").agg(F.count("*").alias("day_headlines"))
    term_counts = (
        dated_news.select(
            "day", F.explode(F.array_distinct(text.terms("headline"))).alias("term")
        )
        .groupBy("day", "term")
        .agg(F.count("*").alias("headlines"))
    )
    frequent_terms = lookup_join(term_counts, daily_totals, ["day"]).filter(
        F.col("headlines") * one_in_n >= F.col("day_headlines")
    )
    return (
        lookup_join(frequent_terms, lexicon, ["term"])
        .filter(F.col("valence").isNull())
        .select("day", "term", "day_headlines", "headlines")
    )


def find_summary_conflicts(news: DataFrame, scorer: Scorer) -> DataFrame:
    """Find news whose headline is bullish and whose full summary is bearish, or vice versa."""
    for text_col in ("headline", "summary"):
        news = scorer.score(news, text_col, f"{text_col}_compound")
        news = news.filter(
            sentiment.label(F.col(f"{text_col}_compound")) != sentiment.NEUTRAL
        )
    return news.filter(F.col("headline_compound") * F.col("summary_compound") < 0)
