"""A naive Bayes headline classifier that trains in one pass and can replace the lexicon scorer.

The saved model is a table of label counts per feature. A feature is a term, prefixed if it is
negated or precedes a contrast word, since either changes the sentiment that the term conveys.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions import text
from tickertone.functions.columns import with_pushdown_barrier
from tickertone.functions.sentiment import (
    BEARISH,
    BULLISH,
    LABELS,
    NEUTRAL,
    ContextRules,
    total,
)
from tickertone.learning.labels import count_votes_per_term
from tickertone.operators.keyed import lookup_join
from tickertone.operators.lexicon import MAX_INLINE_TERMS, build_term_lookup
from tickertone.operators.records import filter_valid_labels
from tickertone.schemas import LONG, TEXT, record

MODEL_SCHEMA = record(term=TEXT, **dict.fromkeys(LABELS, LONG))

# No token starts with punctuation, so these markers never collide with a term.
_EVERY_HEADLINE = "*"
_NEGATED = "!"
_CONCEDED = "<"


def is_held_out() -> Column:
    """Return whether a headline is in the test set. All of its labels fall in the same split."""
    return F.col("first_label_id") % 5 == 0


def train(headline_votes: DataFrame, min_headlines: int = 2) -> DataFrame:
    """Train the model on the headlines that are not held out."""
    train_df = _with_features(headline_votes.filter(~is_held_out()), "headline")
    keep_term = (F.col("headlines") >= min_headlines) | (
        F.col("term") == _EVERY_HEADLINE
    )
    return (
        count_votes_per_term(train_df, F.col("_features"))
        .filter(keep_term)
        .select(MODEL_SCHEMA.names)
    )


def _with_features(df: DataFrame, text_col: str) -> DataFrame:
    rules, terms = ContextRules(), F.col("_terms")

    def tag_term(term: Column, pos: Column) -> Column:
        is_negated = reduce(
            or_, [rules.negates(F.get(terms, pos - offset)) for offset in (1, 2, 3)]
        )
        before_contrast = (F.col("_contrast") >= 0) & (pos < F.col("_contrast"))
        return F.concat_ws(
            "", F.when(is_negated, _NEGATED), F.when(before_contrast, _CONCEDED), term
        )

    return (
        df.withColumn("_terms", text.terms(F.replace(text_col, F.lit("’"), F.lit("'"))))
        .withColumn("_contrast", rules.contrast_position(terms))
        .withColumn(
            "_features", F.array_append(F.transform(terms, tag_term), _EVERY_HEADLINE)
        )
    )


class ClassifierScorer:
    """Scores text as P(bullish) - P(bearish)."""

    def __init__(self, model: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS):
        is_prior = F.col("term") == _EVERY_HEADLINE
        smoothed_counts = {label: F.col(label) + 1 for label in LABELS}
        sum_exprs = [
            F.sum(count).alias(label) for label, count in smoothed_counts.items()
        ]
        class_totals = model.filter(~is_prior).agg(*sum_exprs).first()

        def likelihood(label: str) -> Column:
            return smoothed_counts[label] / F.when(is_prior, 1).otherwise(
                class_totals[label] or 1
            )

        log_odds = [
            F.log(likelihood(label) / likelihood(NEUTRAL))
            for label in (BULLISH, BEARISH)
        ]
        log_odds_df = model.select("term", F.array(*log_odds).alias("valence"))
        self._look_up_evidence = build_term_lookup(log_odds_df, max_inline_terms)

    def score(
        self, df: DataFrame, text_col: str, score_col: str = "compound"
    ) -> DataFrame:
        """Add the model score as `score_col`. Null and blank texts score 0."""
        return self.classify(df, text_col, score_col, "_predicted").drop("_predicted")

    def classify(
        self, df: DataFrame, text_col: str, score_col: str, label_col: str
    ) -> DataFrame:
        """Add the model score and the most likely label. Ties resolve to neutral."""
        evidence_df = self._look_up_evidence(
            _with_features(df, text_col), "_features", "_evidence"
        )

        def log_odds(class_index: int) -> Column:
            term_log_odds = F.transform(
                F.array_compact("_evidence"), lambda x: x[class_index]
            )
            return F.when(text.is_blank(text_col), 0.0).otherwise(total(term_log_odds))

        up_logit = F.col("_up")
        down_logit = F.col("_down")
        max_logit = F.greatest(up_logit, down_logit, F.lit(0.0))
        up_odds = F.exp(up_logit - max_logit)
        down_odds = F.exp(down_logit - max_logit)
        score = (up_odds - down_odds) / (up_odds + down_odds + F.exp(-max_logit))
        is_neutral = (max_logit == 0) | (up_logit == down_logit)
        label = (
            F.when(is_neutral, NEUTRAL)
            .when(up_logit > down_logit, BULLISH)
            .otherwise(BEARISH)
        )
        return (
            evidence_df.select(
                *df.columns, with_pushdown_barrier(_up=log_odds(0), _down=log_odds(1))
            )
            .withColumns({label_col: label, score_col: score})
            .drop("_up", "_down")
        )


def predict_held_out(
    labels: DataFrame, headline_votes: DataFrame, scorer: ClassifierScorer
) -> DataFrame:
    """Join each held-out manual label to the model's `predicted` label and `model_score`."""
    test_df = headline_votes.filter(is_held_out()).select("headline")
    predictions = scorer.classify(test_df, "headline", "model_score", "predicted")
    return lookup_join(
        filter_valid_labels(labels), predictions, ["headline"], "inner"
    ).drop("headline")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the prediction count and accuracy."""
    is_correct = (F.col("predicted") == F.col("label")).cast("int")
    return predictions.agg(
        F.count("*").alias("held_out"), F.avg(is_correct).alias("accuracy")
    )
