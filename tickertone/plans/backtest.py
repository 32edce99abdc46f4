"""Jobs that backtest stored signals against subsequent prices."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.learning import returns
from tickertone.operators import backtest
from tickertone.plans.workspace import Workspace
from tickertone.session import materialize
from tickertone.settings import DEFAULT_SETTINGS, Settings


def signal_forward_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add 5- and 15-minute forward returns to each stored signal, measured from its window end."""
    workspace = Workspace(spark, data_dir, settings)
    signals = workspace.current_signals(
        "window_end", "avg_sentiment", "avg_momentum_pct", "signal"
    )
    return backtest.forward_returns(
        materialize(signals.drop("seq")), workspace.table("market_quotes")
    )


def signal_hit_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the hit rate and forward return statistics for each signal label."""
    return backtest.hit_rates(signal_forward_returns(spark, data_dir, settings))


def signal_strategy_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each ticker's total gain and maximum drawdown from trading on every signal."""
    return backtest.strategy_results(signal_forward_returns(spark, data_dir, settings))


def signal_weight_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest a grid of alternative sentiment weights and thresholds for the signal formula."""
    forward_returns = signal_forward_returns(spark, data_dir, settings)
    return backtest.weight_sweep(forward_returns, formula=settings.formula)


def fit_signal_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the sentiment and momentum weights to forward returns."""
    return returns.fit_weights(
        signal_forward_returns(spark, data_dir, settings), settings.formula
    )


def walk_forward_direction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict whether the price rises after each signal, retraining daily on past data only."""
    return returns.walk_forward(
        signal_forward_returns(spark, data_dir, settings), settings.formula
    )
