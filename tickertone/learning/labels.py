"""Manual label counts per headline and per term, the only training input for the text models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions import text
from tickertone.functions.sentiment import BEARISH, BULLISH, LABELS
from tickertone.operators.records import filter_valid_labels


def count_votes_per_headline(labels: DataFrame) -> DataFrame:
    """Aggregate valid labels by headline into `first_label_id` and a count per label."""
    vote_counts = [F.count_if(F.col("label") == label).alias(label) for label in LABELS]
    first_label_id = F.min("label_id").alias("first_label_id")
    return (
        filter_valid_labels(labels)
        .groupBy("headline")
        .agg(first_label_id, *vote_counts)
    )


def count_votes_per_term(headline_votes: DataFrame, terms: Column) -> DataFrame:
    """Sum label counts per `term`, deduplicating terms within each headline."""
    return (
        headline_votes.select(F.explode(F.array_distinct(terms)).alias("term"), *LABELS)
        .groupBy("term")
        .agg(*[F.sum(label).alias(label) for label in LABELS])
        .withColumn("headlines", sum(map(F.col, LABELS)))
    )


def learn_lexicon(
    labels: DataFrame, min_headlines: int = 5, z_threshold: float = 2.0
) -> DataFrame:
    """Learn a valence in [-4, 4] for each term in at least `min_headlines` labelled headlines.

    The valence is the term's net proportion of bullish labels, shrunk toward zero by `z_threshold`
    standard deviations of sampling noise. Terms with no significant polarity get exactly 0.
    """
    margin = F.col(BULLISH) - F.col(BEARISH)
    polar_count = F.col(BULLISH) + F.col(BEARISH)
    excess_margin = F.abs(margin) - z_threshold * F.sqrt(polar_count)
    valence = F.when(
        excess_margin > 0, 4 * F.signum(margin) * excess_margin / F.col("headlines")
    )
    return (
        count_votes_per_term(count_votes_per_headline(labels), text.terms("headline"))
        .filter(F.col("headlines") >= min_headlines)
        .select(
            "term",
            "headlines",
            BULLISH,
            BEARISH,
            valence.otherwise(0.0).alias("valence"),
        )
    )
