"""Queries that compute and profile factors from the clean panel."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import OHLCV_COLUMNS, KEY_COLUMNS
from panelspark.functions import factors
from panelspark.operators import features, profiling
from panelspark.operators.calendar import split_bounds
from panelspark.operators.drift import population_stability
from panelspark.operators.evaluation import factor_ic
from panelspark.operators.exponential import with_macd
from panelspark.operators.features import FeatureConfig
from panelspark.plans.prices import clean_panel
from panelspark.sources.scratch import materialize

_DEFAULT_CONFIG = FeatureConfig()
_CUSTOM_WINDOW_CONFIG = FeatureConfig(
    momentum_windows=(2, 15),
    volatility_windows=(30,),
    volume_windows=(10, 60),
    rsi_period=7,
    atr_period=10,
    macd_fast=5,
    macd_slow=35,
    macd_signal=5,
)


def _compute_factors(
    spark: SparkSession, data_dir: str, factor_set: factors.Factors
) -> DataFrame:
    return features.with_factors(clean_panel(spark, data_dir), factor_set).select(
        *KEY_COLUMNS, *factor_set.columns
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, with_inputs: bool = False
) -> DataFrame:
    """Return the OHLCV columns, 32 factors and two labels for the bars where all of them are defined."""
    return features.build_features(
        clean_panel(spark, data_dir), with_inputs=with_inputs
    )


def custom_window_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix with non-default windows and periods."""
    return features.build_features(clean_panel(spark, data_dir), _CUSTOM_WINDOW_CONFIG)


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete row of factors for each asset, ready for scoring."""
    return features.most_recent_features(clean_panel(spark, data_dir))


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing returns over windows of 1 to 252 bars."""
    factor_set = (
        factors.trailing_returns(_DEFAULT_CONFIG.momentum_windows)
        + factors.long_momentum()
    )
    return _compute_factors(spark, data_dir, factor_set)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over rolling windows of a week, two weeks, a month and a quarter."""
    return _compute_factors(
        spark, data_dir, factors.volatility(_DEFAULT_CONFIG.volatility_windows)
    )


def volume_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume relative to its weekly and monthly rolling means."""
    return _compute_factors(
        spark, data_dir, factors.volume_deviation(_DEFAULT_CONFIG.volume_windows)
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI)."""
    return _compute_factors(
        spark, data_dir, factors.relative_strength_index(_DEFAULT_CONFIG.rsi_period)
    )


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and the 14-day average true range (ATR)."""
    return _compute_factors(
        spark,
        data_dir,
        factors.true_range() + factors.average_true_range(_DEFAULT_CONFIG.atr_period),
    )


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close, and the MACD line, signal and histogram."""
    return with_macd(clean_panel(spark, data_dir), *_DEFAULT_CONFIG.macd_spans).drop(
        *OHLCV_COLUMNS
    )


def price_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day rolling z-score of the close price."""
    return _compute_factors(spark, data_dir, factors.price_zscore())


def bar_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's high-low range and the position of the close within it."""
    return _compute_factors(spark, data_dir, factors.bar_shape())


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labels: one-bar and five-bar forward returns."""
    return _compute_factors(spark, data_dir, factors.forward_returns())


def cross_sectional_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-sectional z-scores of daily return and volatility for each date."""
    return features.with_cross_sectional_scores(
        _compute_factors(spark, data_dir, features.CROSS_SECTIONAL_INPUTS)
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the twelve highest-variance columns of the feature matrix."""
    return profiling.describe_highest_variance_columns(
        feature_matrix(spark, data_dir),
        [*OHLCV_COLUMNS, *_DEFAULT_CONFIG.factor_columns],
        12,
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of six representative factors."""
    return profiling.correlation_matrix(
        feature_matrix(spark, data_dir), features.REPRESENTATIVE_FACTORS
    )


def factor_ic_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's rank information coefficient (IC) against five-day forward returns on the training split."""
    features_df = materialize(
        feature_matrix(spark, data_dir).drop(*OHLCV_COLUMNS, "fwd_return_1d"), "factors"
    )
    return factor_ic(
        split_bounds(features_df).train(features_df),
        _DEFAULT_CONFIG.factor_columns,
        "fwd_return_5d",
    )


def factor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's population stability index (PSI) for every later month, relative to the training split."""
    features_df = materialize(
        feature_matrix(spark, data_dir).select(
            "trade_date", *_DEFAULT_CONFIG.factor_columns
        ),
        "factors",
    )
    bounds = split_bounds(features_df, val_ratio=0)
    return population_stability(
        bounds.train(features_df),
        bounds.test(features_df),
        _DEFAULT_CONFIG.factor_columns,
    )
