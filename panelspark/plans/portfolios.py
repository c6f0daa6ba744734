"""Queries that construct and backtest portfolios, and evaluate strategy track records."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import KEY_COLUMNS, SIGNAL_COLUMN
from panelspark.jobs.research import ArtifactPaths, write_backtest
from panelspark.operators import performance, sweeps, weights
from panelspark.operators.backtest import Backtest, run_backtest
from panelspark.operators.features import REPRESENTATIVE_FACTORS
from panelspark.operators.weights import BacktestConfig
from panelspark.plans.features import feature_matrix
from panelspark.sources.scratch import scratch_path
from panelspark.sources.tables import read_distinct, read_table

_DAILY_CONFIG = BacktestConfig(risk_column="risk_vol", return_column="next_return")
_WEEKLY_CONFIG = dataclasses.replace(_DAILY_CONFIG, rebalance_frequency="W")
_STRATEGY_KEY = ("strategy_id",)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_distinct(spark, data_dir, "portfolio_inputs")


def _run_single_backtest(
    spark: SparkSession, data_dir: str, config: BacktestConfig
) -> Backtest:
    return run_backtest(
        _read_scores(spark, data_dir), {config.rebalance_frequency: config}
    )


def _strategy_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.with_curves(
        read_distinct(spark, data_dir, "track_records"), _STRATEGY_KEY
    )


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the top and bottom signal quintiles on each date."""
    return weights.with_sides(
        _read_scores(spark, data_dir).select(*KEY_COLUMNS, SIGNAL_COLUMN)
    )


def approx_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`quantile_buckets` using approximate quantiles as the cutoffs."""
    return weights.with_sides(
        _read_scores(spark, data_dir).select(*KEY_COLUMNS, SIGNAL_COLUMN),
        rank_error=0.002,
    )


def bucket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted next-day returns of the long, middle and short buckets."""
    bucketed_df = weights.with_sides(
        _read_scores(spark, data_dir).select("trade_date", SIGNAL_COLUMN, "next_return")
    )
    return weights.returns_by_side(bucketed_df, "next_return")


def daily_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dollar-neutral, inverse-volatility portfolio weights for each date."""
    return (
        _run_single_backtest(spark, data_dir, _DAILY_CONFIG)
        .portfolios.targets()
        .select(*KEY_COLUMNS, "side", "weight")
    )


def weekly_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the :func:`daily_weights` portfolio with weekly rebalancing, holding the weights between rebalances."""
    return (
        _run_single_backtest(spark, data_dir, _WEEKLY_CONFIG).weights().drop("scenario")
    )


def rebalance_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades of each weekly rebalance, with their transaction costs."""
    return (
        _run_single_backtest(spark, data_dir, _WEEKLY_CONFIG).trades().drop("scenario")
    )


def exposure_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily portfolio's exposure by side and its largest position."""
    return weights.exposures(
        _run_single_backtest(spark, data_dir, _DAILY_CONFIG).portfolios
    ).drop("scenario")


def backtest_timeline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the daily portfolio's returns, turnover, costs and curves, and write them to ``output`` with its weights and metrics."""
    artifacts = ArtifactPaths(spark, output or scratch_path(spark, "backtest"))
    write_backtest(artifacts, _run_single_backtest(spark, data_dir, _DAILY_CONFIG))
    return artifacts.timelines.read().drop("scenario", "drawdown")


def asset_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the daily portfolio's returns and transaction costs to individual assets."""
    return (
        _run_single_backtest(spark, data_dir, _DAILY_CONFIG)
        .attribution()
        .drop("scenario")
    )


def backtest_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest metrics for each valid row of ``backtest_configs``."""
    return sweeps.sweep_configs(
        _read_scores(spark, data_dir),
        read_table(spark, data_dir, "backtest_configs"),
        _DAILY_CONFIG,
    )


def factor_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest metrics for six representative factors used directly as signals, as baselines for a model."""
    return sweeps.sweep_signals(feature_matrix(spark, data_dir), REPRESENTATIVE_FACTORS)


def performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Sharpe ratio, drawdown, return and turnover of each strategy in ``track_records``."""
    return performance.summarize_performance(
        _strategy_curves(spark, data_dir), _STRATEGY_KEY
    ).drop("benchmark_return")


def equity_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equity, benchmark and drawdown curves of each strategy in ``track_records``."""
    return _strategy_curves(spark, data_dir).drop(
        "portfolio_ret", "benchmark_ret", "turnover"
    )


def rolling_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 21-day rolling mean turnover of each strategy in ``track_records``."""
    turnover_df = read_distinct(spark, data_dir, "track_records").select(
        *_STRATEGY_KEY, "trade_date", "turnover"
    )
    return performance.with_rolling_turnover(turnover_df, _STRATEGY_KEY)
