"""Backtest any stored signal against a feature store."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import KEY_COLUMNS
from panelspark.functions.frames import (
    select_columns,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.functions.scalars import text
from panelspark.jobs.research import ArtifactPaths, write_backtest
from panelspark.operators.backtest import run_backtest
from panelspark.operators.evaluation import accuracy
from panelspark.operators.performance import METRICS
from panelspark.operators.signals import join_stored_signals
from panelspark.operators.weights import BacktestConfig
from panelspark.sources.scratch import materialize, scratch_scope
from panelspark.sources.stores import Store


def _open(spark: SparkSession, path: str) -> DataFrame:
    store = Store(spark, path)
    return store.read() if store.exists() else spark.read.parquet(path)


@scratch_scope()
def backtest_stored_signal(
    spark: SparkSession,
    feature_path: str,
    signal_path: str,
    column: str,
    output: str,
    sizing: BacktestConfig = BacktestConfig(),
    label: str = "fwd_return_5d",
) -> DataFrame:
    """Backtest the signal in ``column`` on the rows present in both stores, and return a one-row summary.

    Either path may also point to external Parquet data with one row per asset and date. The weights, timeline, metrics
    and summary are written to the :class:`ArtifactPaths` at ``output``, keyed by the column name. ``ic`` is the signal's
    pooled rank correlation with ``label``. Missing columns or duplicate keys raise an error before any output is written.
    """
    features_df = _open(spark, feature_path)
    market_columns = [sizing.risk_column, sizing.return_column, label]
    require_columns(features_df, market_columns, "feature store")
    scored_df = join_stored_signals(features_df, {column: _open(spark, signal_path)})
    scored_df = materialize(
        select_columns(scored_df, *KEY_COLUMNS, column, *market_columns),
        "scored-features",
    )
    if (
        duplicate := aggregate_by(scored_df, ["asset", "trade_date"], rows="count(*)")
        .where("rows > 1")
        .first()
    ):
        raise ValueError(
            f"The stores give {duplicate.rows} rows for {duplicate.asset} on {duplicate.trade_date}."
        )

    out = ArtifactPaths(spark, output)
    write_backtest(out, run_backtest(scored_df, {column: sizing.on(column)}))
    accuracy_df = accuracy(
        with_columns(scored_df, scenario=text(column)), column, label, ["scenario"]
    )
    summary_df = (
        out.metrics.read()
        .join(accuracy_df, "scenario")
        .withColumnRenamed("scenario", "signal_name")
    )
    out.summary.replace(
        summary_df.select(
            "signal_name",
            "row_count",
            "day_count",
            "benchmark_return",
            "ic",
            *METRICS[1:],
        )
    )
    return out.summary.read()
