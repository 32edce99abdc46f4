"""The formula that turns news sentiment and price momentum into one of five signals."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.numbers import clamp, is_number

STRONG_BULLISH = "Strong Bullish"
BULLISH = "Bullish"
MIXED = "Mixed / Neutral"
BEARISH = "Bearish"
STRONG_BEARISH = "Strong Bearish"

# Display color for each signal.
COLORS = {
    STRONG_BULLISH: "#0f9d58",
    BULLISH: "#66bb6a",
    MIXED: "#9e9e9e",
    BEARISH: "#ef5350",
    STRONG_BEARISH: "#c62828",
}


@dataclass(frozen=True)
class SignalFormula:
    """Signal weights and thresholds. Absolute momentum is capped at `full_momentum_pct`."""

    sentiment_weight: float = 0.6
    momentum_weight: float = 0.4
    full_momentum_pct: float = 5.0
    cutoff: float = 0.1
    strong_cutoff: float = 0.35

    def scaled_momentum(self, momentum_pct: Column) -> Column:
        """Scale momentum to [-1, 1] to match the sentiment range."""
        return clamp(momentum_pct / self.full_momentum_pct, 1.0)

    def score(self, sentiment: Column, momentum_pct: Column) -> Column:
        """Return the weighted score, or null if either input is null or NaN."""
        sentiment_term = self.sentiment_weight * sentiment
        momentum_term = self.momentum_weight * self.scaled_momentum(momentum_pct)
        return F.when(
            is_number(sentiment) & is_number(momentum_pct),
            sentiment_term + momentum_term,
        )

    def classify(self, score: Column) -> Column:
        """Map `score` to a signal label. A null score maps to `MIXED`."""
        return (
            F.when(score >= self.strong_cutoff, STRONG_BULLISH)
            .when(score >= self.cutoff, BULLISH)
            .when(score <= -self.strong_cutoff, STRONG_BEARISH)
            .when(score <= -self.cutoff, BEARISH)
            .otherwise(MIXED)
        )

    def signal(self, sentiment: Column, momentum_pct: Column) -> Column:
        """Compute the signal label from sentiment and momentum."""
        return self.classify(self.score(sentiment, momentum_pct))


def direction(signal: Column) -> Column:
    """Return 1 for bullish signals, -1 for bearish signals and null for any other label."""
    is_bullish = signal.isin(BULLISH, STRONG_BULLISH)
    is_bearish = signal.isin(BEARISH, STRONG_BEARISH)
    return F.when(is_bullish, 1).when(is_bearish, -1)


def color(signal: Column) -> Column:
    """Return the display color for `signal`. Unknown labels fall back to the `MIXED` color."""
    palette = F.create_map(*[F.lit(part) for entry in COLORS.items() for part in entry])
    return F.coalesce(palette[signal], F.lit(COLORS[MIXED]))


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change from `before` to `after`, or null if `before` is null or zero."""
    return F.try_divide(after - before, before) * 100


def momentum(close: Column, previous_close: Column) -> Column:
    """Return the percent change since `previous_close`, or 0 if that is null or zero."""
    return F.coalesce(percent_change(previous_close, close), F.lit(0.0))
