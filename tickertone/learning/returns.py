"""Forward return models, fitted from sufficient statistics aggregated in Spark."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickertone.functions.numbers import is_finite
from tickertone.functions.signal import SignalFormula
from tickertone.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    time_bucket_index,
    shift,
)
from tickertone.operators.backtest import unpivot_horizons, append_null_row
from tickertone.operators.history import SIGNAL_KEY, filter_finite_signals
from tickertone.session import materialize

# Two features are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12

# Prior for the direction model: zero-mean pseudo-observations per class, and their variance.
_PRIOR_ROWS, _PRIOR_VARIANCE = 10.0, 0.25

_DAILY_MODEL_SCHEMA = pa.schema(
    {"day": pa.int64(), "training_rows": pa.int64(), "weights": pa.list_(pa.float64())}
)


def fit_weights(
    returns: DataFrame, formula: SignalFormula = SignalFormula()
) -> DataFrame:
    """Fit a least-squares regression of returns on sentiment and scaled momentum per horizon.

    The coefficients are null if there is no unique solution.
    """
    variables = {
        "s": F.col("avg_sentiment"),
        "m": formula.scaled_momentum(F.col("avg_momentum_pct")),
        "r": F.col("return_pct"),
    }
    observations = unpivot_horizons(
        append_null_row(filter_finite_signals(returns))
    ).select(
        "horizon_minutes",
        *[F.when(is_finite("return_pct"), v).alias(n) for n, v in variables.items()],
    )
    covariance_pairs = ("ss", "mm", "rr", "sm", "sr", "mr")
    moments = observations.groupBy("horizon_minutes").agg(
        F.count("r").alias("signals"),
        *[F.avg(name).alias(name) for name in variables],
        *[(F.min(name) < F.max(name)).alias(f"{name}_varies") for name in variables],
        *[F.covar_pop(*pair).alias(pair) for pair in covariance_pairs],
    )
    ss, mm, rr, sm, sr, mr = map(F.col, covariance_pairs)
    raw_det = ss * mm - sm * sm
    has_enough_data = F.col("s_varies") & F.col("m_varies") & (F.col("signals") > 2)
    determinant = F.when(
        has_enough_data & (raw_det > _COLLINEARITY_TOLERANCE * ss * mm), raw_det
    )
    sentiment_coef = (sr * mm - mr * sm) / determinant
    momentum_coef = (mr * ss - sr * sm) / determinant
    r_squared = F.try_divide(sentiment_coef * sr + momentum_coef * mr, rr)
    return moments.select(
        "horizon_minutes",
        "signals",
        (F.col("r") - sentiment_coef * F.col("s") - momentum_coef * F.col("m")).alias(
            "intercept"
        ),
        sentiment_coef.alias("sentiment_weight"),
        momentum_coef.alias("momentum_weight"),
        F.when(F.col("r_varies"), r_squared).alias("r_squared"),
    )


def walk_forward(
    returns: DataFrame, formula: SignalFormula = SignalFormula()
) -> DataFrame:
    """Predict each signal's probability of a positive five-minute return, training on prior days.

    Each daily model is a linear discriminant on sentiment and scaled momentum. It is trained only
    on examples whose outcome was known by the start of the day; days without any are skipped.
    """
    outcome_time = shift("window_end", 5 * MINUTE)
    examples = materialize(
        filter_finite_signals(returns)
        .filter(is_finite("return_5m_pct"))
        .select(
            *SIGNAL_KEY,
            time_bucket_index("window_end", DAY).alias("day"),
            (time_bucket_index(shift(outcome_time, -MICROSECOND), DAY) + 1).alias(
                "usable_from"
            ),
            (F.col("return_5m_pct") > 0).alias("went_up"),
            F.col("avg_sentiment").alias("sentiment"),
            formula.scaled_momentum(F.col("avg_momentum_pct")).alias("momentum"),
        )
    )
    features = [F.lit(1.0), F.col("sentiment"), F.col("momentum")]
    sums = F.array(
        *[F.sum(left * right) for left, right in product(features, features)]
    )
    daily_sums = (
        examples.groupBy("day", "usable_from", "went_up")
        .agg(sums.alias("sums"))
        .collect()
    )

    models = pa.Table.from_pylist(
        list(_fit_daily_models(daily_sums, len(features))), _DAILY_MODEL_SCHEMA
    )
    log_odds = sum(F.col("weights")[i] * feature for i, feature in enumerate(features))
    up_probability = (1 / (1 + F.exp(-log_odds))).alias("up_probability")
    return examples.join(returns.sparkSession.createDataFrame(models), "day").select(
        *SIGNAL_KEY, "training_rows", "went_up", up_probability
    )


def _fit_daily_models(daily_sums: list[Row], num_features: int) -> Iterator[dict]:
    """Yield one model per day with prior training data. `daily_sums` has a few rows per day."""
    pending = sorted(daily_sums, key=lambda row: row["usable_from"], reverse=True)
    running_sums = np.zeros((2, num_features, num_features))
    for day in sorted({row["day"] for row in daily_sums}):
        while pending and pending[-1]["usable_from"] <= day:
            row = pending.pop()
            running_sums[int(row["went_up"])] += np.reshape(
                row["sums"], (num_features, num_features)
            )
        if training_rows := int(running_sums[:, 0, 0].sum()):
            yield {
                "day": day,
                "training_rows": training_rows,
                "weights": _fit_discriminant(running_sums),
            }


def _fit_discriminant(sums: np.ndarray) -> list[float]:
    """Fit the log-odds intercept and slopes from per-class cross-product sums of (1, features)."""
    counts = sums[:, 0, 0] + _PRIOR_ROWS
    means = sums[:, 0, 1:] / counts[:, None]
    scatter = sums[:, 1:, 1:].sum(axis=0) - (means.T * counts) @ means
    scatter += 2 * _PRIOR_ROWS * _PRIOR_VARIANCE * np.eye(len(scatter))
    slopes = np.linalg.solve(scatter / counts.sum(), means[1] - means[0])
    return [np.log(counts[1] / counts[0]) - slopes @ means.mean(axis=0), *slopes]
