"""Interchangeable sentiment scorers that score each row's text from -1 to 1."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions import sentiment, text
from tickertone.functions.columns import with_pushdown_barrier
from tickertone.functions.sentiment import ContextRules
from tickertone.operators.lexicon import MAX_INLINE_TERMS, TermLookup, build_term_lookup


class Scorer(Protocol):
    """The interface between the jobs and a sentiment model."""

    def score(
        self, df: DataFrame, text_col: str, score_col: str = "compound"
    ) -> DataFrame:
        """Add `score_col` to `df`. May raise `MicroBatchRequiredError` for streaming input."""


class LexiconScorer:
    """Lexicon-based text scorer implemented entirely in Spark SQL.

    The lexicon must have `term` and `valence` columns, with one row per term. If `phrases` is set,
    a bigram found in the lexicon is scored as a single term instead of as two words.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        phrases: bool = False,
        rules: ContextRules = ContextRules(),
        max_inline_terms: int = MAX_INLINE_TERMS,
    ):
        self.phrases, self.rules = phrases, rules
        self._lexicon = lexicon
        self._max_inline_terms = max_inline_terms

    def score(
        self, df: DataFrame, text_col: str, score_col: str = "compound"
    ) -> DataFrame:
        """Add the compound score of `text_col`. Null and blank texts score 0."""
        return self._score(df, text_col, {score_col: self.phrases})

    def score_both_ways(
        self, df: DataFrame, text_col: str, words_col: str, phrases_col: str
    ) -> DataFrame:
        """Add scores without and with phrase matching, tokenizing the text only once."""
        return self._score(df, text_col, {words_col: False, phrases_col: True})

    def analyze(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `compound`, `label`, the three polarity proportions and `phrase_count`."""
        hits, emphasis = F.col("_hits"), F.col("_gain")
        phrase_count = text.count_char("_roles", "(") if self.phrases else F.lit(0)
        prepared = self._prepare(df, text_col, self.phrases)
        components = prepared.withColumn("_hits", self._hits(self.phrases)).select(
            *df.columns,
            with_pushdown_barrier(
                _sum=sentiment.total(hits),
                _gain=sentiment.punctuation_emphasis(text_col),
                _masses=sentiment.polarity_weights(hits, F.size("_terms")),
                phrase_count=phrase_count,
            ),
        )
        compound = sentiment.compound(sentiment.apply_emphasis(F.col("_sum"), emphasis))
        proportions = sentiment.polarity_proportions(F.col("_masses"), emphasis)
        results = {
            "compound": compound,
            "label": sentiment.label(compound),
            **proportions,
        }
        return components.withColumns(results).drop("_sum", "_gain", "_masses")

    def explain(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return one row per lexicon hit, replacing the text with `pos`, `term` and final `valence`."""
        terms = F.col("_terms")
        if self.phrases:
            terms = sentiment.apply_phrases(terms, F.col("_pairs"), F.col("_roles"))
        hits = F.transform(
            F.arrays_zip(
                terms.alias("term"), self._valences(self.phrases).alias("valence")
            ),
            lambda hit, pos: F.when(
                hit["valence"].isNotNull(), hit.withField("pos", pos)
            ),
        )
        passthrough_cols = [name for name in df.columns if name != text_col]
        prepared = self._prepare(df, text_col, self.phrases)
        return prepared.select(
            *passthrough_cols, F.inline(F.array_compact(hits))
        ).select(*passthrough_cols, "pos", "term", "valence")

    @cached_property
    def _look_up_words(self) -> TermLookup:
        words = self._lexicon.where(~F.col("term").contains(" "))
        return build_term_lookup(words, self._max_inline_terms)

    @cached_property
    def _look_up_phrases(self) -> TermLookup:
        phrases = self._lexicon.where(F.col("term").contains(" "))
        return build_term_lookup(phrases, self._max_inline_terms)

    def _score(
        self, df: DataFrame, text_col: str, phrases_by_col: dict[str, bool]
    ) -> DataFrame:
        sums = {
            name: sentiment.total(self._hits(enabled))
            for name, enabled in phrases_by_col.items()
        }
        components = self._prepare(df, text_col, any(phrases_by_col.values())).select(
            *[name for name in df.columns if name not in sums],
            with_pushdown_barrier(
                _gain=sentiment.punctuation_emphasis(text_col), **sums
            ),
        )
        scores = {
            name: sentiment.compound(
                sentiment.apply_emphasis(F.col(name), F.col("_gain"))
            )
            for name in sums
        }
        return components.withColumns(scores).drop("_gain")

    def _prepare(self, df: DataFrame, text_col: str, phrases: bool) -> DataFrame:
        """Add the rule inputs as columns so they are computed once per text, not per token."""
        df = df.withColumn("_tokens", text.tokenize(text_col))
        df = df.withColumn("_terms", text.lowercase_tokens("_tokens"))
        df = self._look_up_words(df, "_terms", "_words")
        context = {
            "_bonus": self.rules.capitals_bonus(F.col("_tokens")),
            "_contrast": self.rules.contrast_position(F.col("_terms")),
        }
        if phrases:
            df = df.withColumn("_pairs", text.bigrams("_terms"))
            df = self._look_up_phrases(df, "_pairs", "_phrases")
            context["_roles"] = sentiment.tag_phrase_roles(F.col("_phrases"))
        return df.withColumns(context)

    def _valences(self, phrases: bool) -> Column:
        base_valences = F.col("_words")
        if phrases:
            base_valences = sentiment.apply_phrases(
                base_valences, F.col("_phrases"), F.col("_roles")
            )
        return self.rules.adjust(
            base_valences, *map(F.col, ("_tokens", "_terms", "_bonus", "_contrast"))
        )

    def _hits(self, phrases: bool) -> Column:
        return F.array_compact(self._valences(phrases))


class ModelScorer:
    """Scorer that wraps any Python model, loaded once per task and applied to Arrow batches.

    `load_model` returns a function that maps a text to a score or, if `batched`, a list of texts
    to one score per text. Null texts are passed as empty strings.
    """

    def __init__(self, load_model: Callable[[], Callable], batched: bool = False):
        self.load_model = load_model
        self.batched = batched

    def score(
        self, df: DataFrame, text_col: str, score_col: str = "compound"
    ) -> DataFrame:
        """Add the model's score for `text_col` as `score_col`."""
        load_model = self.load_model
        batched = self.batched

        @F.pandas_udf("double")
        def apply_model(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for texts in batches:
                scores: Iterable[float] = (
                    model(texts.tolist()) if batched else map(model, texts)
                )
                yield pd.Series(list(scores), dtype="float64")

        return df.withColumn(score_col, apply_model(F.coalesce(text_col, F.lit(""))))
