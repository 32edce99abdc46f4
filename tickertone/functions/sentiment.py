"""Rule-based sentiment: word valences adjusted for their context and summed into a score.

The five rules (capitalization, degree modifiers, negation, contrast and punctuation) follow Hutto
and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text",
2014. A text's valences are an array with one entry per token, null for tokens with no sentiment.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.numbers import EPSILON, round_to
from tickertone.functions.text import count_char, is_all_capitals

BULLISH, BEARISH, NEUTRAL = LABELS = ("bullish", "bearish", "neutral")

# Minimum absolute score for a bullish or bearish label.
LABEL_THRESHOLD = 0.15


@dataclass(frozen=True)
class ContextRules:
    """Word lists and weights for adjusting a token's valence based on its context."""

    boosters: str = "very really extremely highly hugely sharply substantially"
    dampeners: str = "slightly somewhat marginally barely hardly partly"
    negators: str = "not never none nor neither without cannot"
    negating_suffix: str = "n't"
    contrast_word: str = "but"
    capitals_gain: float = 0.733
    degree_gain: float = 0.293
    degree_fades: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    before_contrast: float = 0.5
    after_contrast: float = 1.5

    def negates(self, term: Column) -> Column:
        """Return whether `term` negates the words that follow it."""
        return _in_word_list(term, self.negators) | term.endswith(self.negating_suffix)

    def contrast_position(self, terms: Column) -> Column:
        """Return the zero-based index of the first contrast word, or -1 if there is none."""
        return F.array_position(terms, self.contrast_word) - 1

    def capitals_bonus(self, tokens: Column) -> Column:
        """Return the valence boost for all-caps tokens, or 0 if every token is all caps."""
        return F.when(F.forall(tokens, is_all_capitals), 0.0).otherwise(
            self.capitals_gain
        )

    def adjust(
        self,
        valences: Column,
        tokens: Column,
        terms: Column,
        bonus: Column,
        contrast_pos: Column,
    ) -> Column:
        """Apply the context rules to `valences`.

        `bonus` comes from `capitals_bonus` and `contrast_pos` from `contrast_position`.
        """

        def adjust_valence(valence: Column, pos: Column) -> Column:
            is_emphasized = (bonus != 0) & is_all_capitals(tokens[pos])
            magnitude = F.abs(valence) + F.when(is_emphasized, bonus).otherwise(0.0)
            factor = F.signum(valence)
            for offset, decay in enumerate(self.degree_fades, start=1):
                word = F.get(terms, pos - offset)
                gain = self.degree_gain * decay
                is_booster = _in_word_list(word, self.boosters)
                is_dampener = _in_word_list(word, self.dampeners)
                magnitude += (
                    F.when(is_booster, gain).when(is_dampener, -gain).otherwise(0.0)
                )
                factor *= F.when(self.negates(word), self.negation_factor).otherwise(
                    1.0
                )
            factor *= (
                F.when((contrast_pos < 0) | (pos == contrast_pos), 1.0)
                .when(pos < contrast_pos, self.before_contrast)
                .otherwise(self.after_contrast)
            )
            return F.when(valence != 0, magnitude * factor)

        return F.transform(valences, adjust_valence)


def _in_word_list(term: Column, words: str) -> Column:
    return F.array_contains(F.split(F.lit(words), " "), term)


def tag_phrase_roles(bigram_valences: Column) -> Column:
    """Tag each token with one character: "(" starts a two-word phrase, ")" ends it, "." otherwise.

    Left-to-right replacement prevents phrases from overlapping.
    """
    candidates = F.transform(
        bigram_valences, lambda v: F.when(v.isNull(), ".").otherwise("x")
    )
    return F.regexp_replace(F.array_join(candidates, ""), "x.", "()")


def apply_phrases(
    word_valences: Column, bigram_valences: Column, roles: Column
) -> Column:
    """Override `word_valences` with each phrase's valence on its first token, null on its second."""
    return F.zip_with(
        F.split(roles, ""),
        F.arrays_zip(word_valences.alias("word"), bigram_valences.alias("pair")),
        lambda role, entry: F.when(role == ".", entry["word"]).when(
            role == "(", entry["pair"]
        ),
    )


def punctuation_emphasis(text: Column | str) -> Column:
    """Compute the intensity that exclamation and question marks add to `text`."""
    text = F.coalesce(text, F.lit(""))
    question_count = count_char(text, "?")
    question_boost = (
        F.when(question_count < 2, 0.0)
        .when(question_count < 4, question_count * 0.18)
        .otherwise(0.96)
    )
    return F.least(count_char(text, "!"), F.lit(4)) * 0.292 + question_boost


def total(values: Column) -> Column:
    """Sum an array of non-null doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def apply_emphasis(valence_sum: Column, emphasis: Column) -> Column:
    """Increase the magnitude of `valence_sum` by `emphasis`. A zero sum has no sign and stays 0."""
    boosted = valence_sum + F.signum(valence_sum) * emphasis
    return F.when(F.abs(valence_sum) > EPSILON, boosted).otherwise(0.0)


def compound(valence_sum: Column) -> Column:
    """Normalize `valence_sum` to [-1, 1], rounded to four decimal places."""
    return round_to(valence_sum / F.sqrt(valence_sum * valence_sum + 15), 4)


def label(score: Column) -> Column:
    """Classify `score` as bullish, bearish or neutral."""
    return (
        F.when(is_bullish(score), BULLISH)
        .when(is_bearish(score), BEARISH)
        .otherwise(NEUTRAL)
    )


def is_bullish(score: Column) -> Column:
    """Return whether `score` is at or above the bullish threshold."""
    return score >= LABEL_THRESHOLD


def is_bearish(score: Column) -> Column:
    """Return whether `score` is at or below the bearish threshold."""
    return score <= -LABEL_THRESHOLD


def polarity_weights(matched_valences: Column, token_count: Column) -> Column:
    """Sum token weights by polarity. Each token weighs 1 plus its absolute valence."""
    polar_count = F.size(
        F.filter(matched_valences, lambda valence: F.abs(valence) > EPSILON)
    )

    def sum_weights(sign: int) -> Column:
        same_sign = F.filter(matched_valences, lambda valence: valence * sign > EPSILON)
        return total(F.transform(same_sign, lambda valence: F.abs(valence) + 1))

    return F.struct(
        sum_weights(1).alias("positive"),
        sum_weights(-1).alias("negative"),
        (token_count - polar_count).alias("neutral"),
    )


def polarity_proportions(weights: Column, emphasis: Column) -> dict[str, Column]:
    """Add `emphasis` to the dominant polarity and return proportions to three decimal places."""
    margin = weights["positive"] - weights["negative"]
    positive = weights["positive"] + F.when(margin > EPSILON, emphasis).otherwise(0.0)
    negative = weights["negative"] + F.when(margin < -EPSILON, emphasis).otherwise(0.0)
    weight_sum = positive + negative + weights["neutral"]

    def proportion(weight: Column, default: float) -> Column:
        return F.when(
            weight_sum > 0, round_to(weight / weight_sum + EPSILON, 3)
        ).otherwise(default)

    return {
        "positive": proportion(positive, 0.0),
        "negative": proportion(negative, 0.0),
        "neutral": proportion(weights["neutral"], 1.0),
    }
