"""Queries that smooth external signals, join them to features, and evaluate their predictive power."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import KEY_COLUMNS, SIGNAL_COLUMN
from panelspark.operators import evaluation
from panelspark.operators.calendar import split_bounds
from panelspark.operators.signals import (
    join_signals,
    latest_signals,
    with_smoothed_signal,
)
from panelspark.plans.features import feature_matrix
from panelspark.sources.scratch import scratch_path
from panelspark.sources.stores import Store
from panelspark.sources.tables import read_distinct, read_table


def current_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published signal for each asset and date."""
    return latest_signals(read_table(spark, data_dir, "alpha_signals")).drop("seq")


def smooth_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest signals and their five-row moving average to a store, and read them back."""
    store = Store(spark, scratch_path(spark, "smoothed-signals"), dated_by="trade_date")
    store.replace(with_smoothed_signal(current_signals(spark, data_dir)))
    return store.read()


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the feature matrix to the latest signals."""
    return join_signals(
        feature_matrix(spark, data_dir),
        current_signals(spark, data_dir),
        how="left",
        by_asset=True,
    )


def signal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feature matrix to the latest signals and select the columns needed for a backtest."""
    scored_df = join_signals(
        feature_matrix(spark, data_dir), current_signals(spark, data_dir)
    )
    return scored_df.select(*KEY_COLUMNS, SIGNAL_COLUMN, "ann_vol_21d", "fwd_return_1d")


def signal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal's prediction error and pooled rank correlation with realised returns for each split."""
    df = read_distinct(spark, data_dir, "portfolio_inputs")
    return evaluation.accuracy(
        split_bounds(df).label(df), SIGNAL_COLUMN, "next_return", ["split_name"]
    )


def daily_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal's daily rank correlation with next-day returns (rank IC) and its monthly mean."""
    return evaluation.daily_ic(
        read_distinct(spark, data_dir, "portfolio_inputs"), SIGNAL_COLUMN, "next_return"
    )
