"""Backtest sweeps for comparing portfolio configs or candidate signals."""

import dataclasses
import functools
import itertools
import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row

from panelspark.functions.frames import quote_identifier, with_columns
from panelspark.functions.scalars import double, finite_or_null
from panelspark.operators.backtest import run_backtest
from panelspark.operators.performance import METRICS
from panelspark.operators.signals import rolling_mean_expr
from panelspark.operators.weights import BacktestConfig

log = logging.getLogger(__name__)

_CONFIGS_PER_RUN = 64
_NUMERIC_SETTINGS = ("top_quantile", "gross_leverage", "cost_bps")


def validate_configs(
    configs_df: DataFrame, defaults: BacktestConfig = BacktestConfig()
) -> DataFrame:
    """Fill NULL settings with defaults and set a ``skip_reason`` on invalid configs.

    Any ``rebalance_frequency`` other than ``W`` is treated as daily.
    """
    filled_df = with_columns(
        configs_df,
        **{
            name: f"coalesce({name}, {double(getattr(defaults, name))})"
            for name in _NUMERIC_SETTINGS
        },
        rebalance_frequency="IF(rebalance_frequency = 'W', 'W', 'D')",
        smoothing_window="coalesce(smoothing_window, 1)",
    )
    skip_conditions = {
        **{
            f"{name} is not finite": f"{finite_or_null(name)} IS NULL"
            for name in _NUMERIC_SETTINGS
        },
        "top_quantile is outside 0 to 1": "top_quantile NOT BETWEEN 0 AND 1",
        "gross_leverage is negative": "gross_leverage < 0",
        "smoothing_window is below 1": "smoothing_window < 1",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in skip_conditions.items()
    )
    return with_columns(filled_df, skip_reason=f"CASE {when_clauses} END")


def _iter_runnable_configs(validated_df: DataFrame) -> Iterator[Row]:
    for config in validated_df.toLocalIterator():
        if config.skip_reason:
            log.warning(
                "Skipping backtest config %s: %s.", config.config_id, config.skip_reason
            )
        else:
            yield config


def _sweep_batch(
    scores_df: DataFrame, configs: Sequence[Row], defaults: BacktestConfig
) -> DataFrame:
    signal_exprs, scenarios = {}, {}
    for config in configs:
        signal = f"_signal_{config.smoothing_window}"
        signal_exprs[signal] = rolling_mean_expr(
            defaults.signal_column, config.smoothing_window
        )
        settings = {
            name: config[name] for name in (*_NUMERIC_SETTINGS, "rebalance_frequency")
        }
        scenarios[str(config.config_id)] = dataclasses.replace(
            defaults, signal_column=signal, **settings
        )
    return run_backtest(with_columns(scores_df, **signal_exprs), scenarios).metrics()


def sweep_configs(
    scores_df: DataFrame,
    configs_df: DataFrame,
    defaults: BacktestConfig = BacktestConfig(),
) -> DataFrame:
    """Return backtest metrics for each valid config. Invalid configs are skipped and logged with their reason.

    ``defaults`` provides the column names in ``scores_df`` and the values for NULL settings. Configs run in batches
    that share scans and shuffles.
    """
    validated_df = validate_configs(configs_df, defaults)
    config_batches = itertools.batched(
        _iter_runnable_configs(validated_df), _CONFIGS_PER_RUN
    )
    batch_metrics = [
        _sweep_batch(scores_df, batch, defaults) for batch in config_batches
    ]
    metrics_df = functools.reduce(
        DataFrame.union,
        batch_metrics or [run_backtest(scores_df.limit(0), {"0": defaults}).metrics()],
    )
    config_metrics_df = metrics_df.selectExpr("bigint(scenario) AS config_id", *METRICS)
    runnable_df = validated_df.where("skip_reason IS NULL").select("config_id")
    return runnable_df.join(config_metrics_df, "config_id", "left").fillna(
        {"day_count": 0}
    )


def sweep_signals(
    features_df: DataFrame,
    features: Sequence[str],
    config: BacktestConfig = BacktestConfig(),
) -> DataFrame:
    """Backtest each feature as a signal, going long on high values, and return its metrics.

    Values are rounded to nine decimal places so that floating-point error does not split ties across sides.
    """
    signal_exprs = {
        f"_signal_{index}": f"rint({quote_identifier(name)} * 1e9) / 1e9"
        for index, name in enumerate(features)
    }
    scenarios = {
        name: dataclasses.replace(config, signal_column=signal)
        for name, signal in zip(features, signal_exprs)
    }
    backtest = run_backtest(with_columns(features_df, **signal_exprs), scenarios)
    return backtest.metrics().selectExpr("scenario AS feature", *METRICS)
