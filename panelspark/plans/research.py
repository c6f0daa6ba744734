"""Queries that run the research pipeline stages, writing to a scratch folder unless ``output`` is given."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import KEY_COLUMNS, PAIR_COLUMNS, SIGNAL_COLUMN
from panelspark.functions.frames import aggregate_by
from panelspark.jobs import research
from panelspark.jobs.ablation import AblationStudy
from panelspark.jobs.research import ArtifactPaths, ResearchConfig
from panelspark.jobs.signal_backtest import backtest_stored_signal
from panelspark.operators import overlay, performance
from panelspark.operators.attribution import attribute_to_factors
from panelspark.operators.backtest import (
    BASELINE,
    REBALANCING_SCENARIOS,
    backtest_weights,
    run_backtest,
)
from panelspark.operators.features import REPRESENTATIVE_FACTORS, FeatureConfig
from panelspark.operators.pairs import scan_pairs, screen_and_test_pairs
from panelspark.operators.signals import (
    prefilter_by_keys,
    join_signals,
    with_blended_signal,
    with_smoothed_signal,
)
from panelspark.operators.weights import BacktestConfig
from panelspark.plans.features import feature_matrix
from panelspark.plans.modeling import validation_importance
from panelspark.plans.prices import unpacked_price_folder
from panelspark.plans.signals import current_signals
from panelspark.sources.price_files import list_price_files
from panelspark.sources.scratch import materialize, scratch_path
from panelspark.sources.stores import Store

_BACKTEST_CONFIG = BacktestConfig()
_OVERLAY_SHARE = 0.2


def _prepare_feature_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> ArtifactPaths:
    """Write the full feature matrix to a run's feature store and return the run's artifact paths.

    Later stages read only the columns they need. Scratch folders have no external readers, so they use a compact layout:
    factors that can be derived from their own row are not written, and others are stored as their smaller inputs.
    """
    artifacts = ArtifactPaths(spark, output or scratch_path(spark, "research"))
    is_compact = not output
    features_df = feature_matrix(spark, data_dir, is_compact)
    config = FeatureConfig()
    artifacts.features.replace(
        features_df,
        config.implied_in(features_df) if is_compact else None,
        hidden=config.input_columns,
    )
    return artifacts


def feature_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from the CSV folder, along with reports on rejected files, data quality and coverage."""
    artifacts = ArtifactPaths(spark, scratch_path(spark, "research"))
    research.build_feature_store(
        list_price_files(spark, unpacked_price_folder(spark, data_dir)), artifacts
    )
    return artifacts.features.read()


def signal_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the return model on the feature store and return its raw and smoothed signals."""
    artifacts = _prepare_feature_store(spark, data_dir)
    research.build_signal_stores(artifacts)
    return artifacts.smoothed_signals.read()


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the return model's permutation importance for all price factors and return the top fifteen."""
    artifacts = _prepare_feature_store(spark, data_dir)
    artifacts.importance.replace(validation_importance(artifacts.features.read()))
    top_features_df = artifacts.importance.read().where(
        "importance IS NOT NULL AND importance_rank <= 15"
    )
    return top_features_df.select(
        "importance_rank", "feature", "row_count", "importance"
    )


def holdout_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the return model's signal separately on each split. The drop from train to test measures overfitting."""
    artifacts = _prepare_feature_store(spark, data_dir, output)
    research.train_and_score(artifacts)
    scored_df = join_signals(
        artifacts.features.read(),
        artifacts.signals.read(),
        [SIGNAL_COLUMN, "split_name"],
    )
    split_dates_df = aggregate_by(
        artifacts.signals.read(),
        ["split_name"],
        first_date="min(trade_date)",
        last_date="max(trade_date)",
    )
    metrics_df = run_backtest(scored_df, by=["split_name"]).metrics()
    return split_dates_df.join(metrics_df, "split_name").select(
        *split_dates_df.columns, "benchmark_return", *performance.METRICS
    )


def long_short_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a daily long/short portfolio on the external signals and return its timeline net of costs."""
    artifacts = _prepare_feature_store(spark, data_dir)
    artifacts.signals.replace(current_signals(spark, data_dir))
    research.backtest_signals(artifacts, ResearchConfig(scenarios=BASELINE))
    return artifacts.timelines.read().drop("scenario")


def named_signal_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the external signal, the model's signal and their blend, then backtest each on the same holdout rows."""
    artifacts = _prepare_feature_store(spark, data_dir, output)
    research.train_and_score(artifacts)
    holdout_df = (
        artifacts.signals.read()
        .where("split_name != 'train'")
        .selectExpr(*KEY_COLUMNS, f"{SIGNAL_COLUMN} AS model")
    )
    external_df = (
        current_signals(spark, data_dir)
        .selectExpr(*KEY_COLUMNS, f"{SIGNAL_COLUMN} AS outside")
        .dropna()
    )
    signals_df = with_blended_signal(
        materialize(holdout_df.join(external_df, list(KEY_COLUMNS)), "held-out"),
        ["outside", "model"],
        "blend",
    )

    def write_and_backtest(signal_name: str) -> DataFrame:
        store = Store(
            spark, f"{artifacts.folder}/{signal_name}/signals", dated_by="trade_date"
        )
        store.replace(signals_df.select(*KEY_COLUMNS, signal_name))
        return backtest_stored_signal(
            spark,
            artifacts.features.path,
            store.path,
            signal_name,
            f"{artifacts.folder}/{signal_name}",
        )

    return reduce(
        DataFrame.union, map(write_and_backtest, ("outside", "model", "blend"))
    )


def factor_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the daily gross return of :func:`long_short_backtest` to six factors and an asset-specific residual."""
    scored_df = join_signals(
        feature_matrix(spark, data_dir), current_signals(spark, data_dir)
    )
    market_columns = (
        _BACKTEST_CONFIG.risk_column,
        _BACKTEST_CONFIG.return_column,
        *REPRESENTATIVE_FACTORS,
    )
    scored_df = materialize(
        scored_df.select(*KEY_COLUMNS, SIGNAL_COLUMN, *market_columns), "scored-factors"
    )
    holdings_df = scored_df.join(run_backtest(scored_df).weights(), list(KEY_COLUMNS))
    return attribute_to_factors(
        holdings_df, REPRESENTATIVE_FACTORS, _BACKTEST_CONFIG.return_column
    )


def scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest metrics for the external signals traded daily, weekly, and weekly after smoothing."""
    artifacts = _prepare_feature_store(spark, data_dir)
    artifacts.signals.replace(current_signals(spark, data_dir))
    artifacts.smoothed_signals.replace(with_smoothed_signal(artifacts.signals.read()))
    research.backtest_signals(artifacts)
    return artifacts.metrics.read().drop("benchmark_return")


def scenario_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equity, drawdown and turnover series for each scenario in :func:`scenario_comparison`."""
    signals_df = with_smoothed_signal(current_signals(spark, data_dir))
    scored_df = join_signals(
        feature_matrix(spark, data_dir),
        signals_df,
        signals_df.drop(*KEY_COLUMNS).columns,
    )
    timelines_df = run_backtest(scored_df, REBALANCING_SCENARIOS).timeline()
    series_columns = (
        "portfolio_ret",
        "turnover",
        "equity_curve",
        "benchmark_curve",
        "drawdown",
    )
    return performance.with_rolling_turnover(
        timelines_df.select("scenario", "trade_date", *series_columns), ["scenario"]
    )


def pair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all twenty :func:`pair_scan` candidates with their test results, to show why some were not selected."""
    return screen_and_test_pairs(
        _prepare_feature_store(spark, data_dir).features.read(), count=20
    )


def pair_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most correlated pairs in the feature store that pass the cointegration test."""
    return scan_pairs(_prepare_feature_store(spark, data_dir).features.read())


def pair_scan_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pairs selected by :func:`pair_scan` and return their daily spread positions."""
    artifacts = _prepare_feature_store(spark, data_dir)
    research.find_pairs(artifacts)
    return artifacts.pair_signals.read().select(
        *PAIR_COLUMNS, "trade_date", "spread", "zscore", "pair_position"
    )


def _holdings_with_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    artifacts = _prepare_feature_store(spark, data_dir)
    research.find_pairs(artifacts)
    features_df = artifacts.features.read()
    signals_df = current_signals(spark, data_dir)
    base_weights_df = run_backtest(
        join_signals(prefilter_by_keys(features_df, signals_df), signals_df)
    ).weights()
    allocations = overlay.allocate_by_half_life(artifacts.pairs.read())
    positions_df = artifacts.pair_signals.read()
    leverage = _BACKTEST_CONFIG.gross_leverage
    weights_df = overlay.overlay_weights(
        base_weights_df,
        positions_df,
        allocations,
        _OVERLAY_SHARE,
        leverage,
        dollar_neutral=True,
    )
    return weights_df.join(
        prefilter_by_keys(features_df, weights_df).select(
            *KEY_COLUMNS, _BACKTEST_CONFIG.return_column
        ),
        list(KEY_COLUMNS),
    )


def pair_overlay_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily long/short portfolio weights with 20% of gross leverage allocated to dollar-neutral pair trades."""
    return _holdings_with_overlay(spark, data_dir).drop(_BACKTEST_CONFIG.return_column)


def pair_overlay_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest metrics with and without the pair overlay. Pairs are selected in sample, so results are optimistic."""
    holdings_df = materialize(_holdings_with_overlay(spark, data_dir), "holdings")
    weight_column_by_scenario = {"Base": "base_weight", "With_Overlay": "weight"}
    backtest = backtest_weights(
        holdings_df,
        weight_column_by_scenario,
        _BACKTEST_CONFIG.return_column,
        _BACKTEST_CONFIG.cost_bps,
    )
    return backtest.metrics().drop("benchmark_return")


def research_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV folder and return one row of results per scenario."""
    return research.run_research(
        spark, unpacked_price_folder(spark, data_dir), scratch_path(spark, "research")
    )


def research_rerun(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline, rerun it with 50% of dates for training and 25% for validation, and return the new model report."""
    price_folder = unpacked_price_folder(spark, data_dir)
    output = output or scratch_path(spark, "research")
    research.run_research(spark, price_folder, output)
    research.run_research(
        spark, price_folder, output, ResearchConfig(train_ratio=0.5, val_ratio=0.25)
    )
    return ArtifactPaths(spark, output).model_report.read()


def feature_ablation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute validation and weekly smoothed portfolio metrics with all factors, and with each factor family left out."""
    study = AblationStudy(_prepare_feature_store(spark, data_dir, output))
    accuracy_columns = "val_rows", "baseline_rmse", "val_rmse", "val_ic"
    portfolio_columns = "sharpe", "total_return", "max_drawdown", "avg_turnover"
    return study.run(ResearchConfig().features.families).select(
        "left_out", "factor_count", *accuracy_columns, *portfolio_columns
    )
