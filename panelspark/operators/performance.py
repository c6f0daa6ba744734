"""Equity curves and performance metrics for multiple daily return series.

Each series has one row per ``keys`` and ``trade_date``, with ``portfolio_ret`` and ``benchmark_ret``. NULL returns are
ignored.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.columns import TRADING_DAYS_PER_YEAR
from panelspark.functions.aggregates import latest_non_null, varies
from panelspark.functions.frames import (
    select_columns,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.functions.rolling import RollingWindow, with_rolling_columns
from panelspark.functions.scalars import double, simple_return
from panelspark.functions.series import SeriesWindow

METRICS = (
    "day_count",
    "sharpe",
    "max_drawdown",
    "avg_drawdown",
    "total_return",
    "relative_return",
    "avg_turnover",
)
DRAWDOWN_STATUS_SCHEMA = "day_count bigint, last_date date, equity double, peak_equity double, drawdown double, max_drawdown double"


def with_curves(returns_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``equity_curve``, ``benchmark_curve``, ``peak_equity`` and ``drawdown``.

    Curves are computed directly as cumulative products, so a loss of 100% or more takes them to zero or below. The peak
    starts at the first day's equity, not at 1.
    """
    require_columns(
        returns_df,
        (*keys, "trade_date", "portfolio_ret", "benchmark_ret"),
        "return series",
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    curve_exprs = {
        curve_column: F.when(
            F.expr(f"{return_column} IS NOT NULL"),
            F.product(F.expr(f"1 + {return_column}")).over(cumulative_window),
        )
        for curve_column, return_column in (
            ("equity_curve", "portfolio_ret"),
            ("benchmark_curve", "benchmark_ret"),
        )
    }
    peak_expr = f"IF(equity_curve IS NULL, NULL, {SeriesWindow(tuple(keys)).running('max(equity_curve)')})"
    with_peak_df = with_columns(
        returns_df.withColumns(curve_exprs), peak_equity=peak_expr
    )
    return with_columns(
        with_peak_df, drawdown=simple_return("equity_curve", "peak_equity")
    )


def with_rolling_turnover(
    timeline_df: DataFrame, keys: Sequence[str], window_size: int = 21
) -> DataFrame:
    """Add ``turnover_<window_size>d``, the mean turnover over a full trailing window."""
    window = RollingWindow("turnover", window_size)
    output_column = f"turnover_{window_size}d"
    rolling_df = with_rolling_columns(timeline_df, SeriesWindow(tuple(keys)), [window])
    return select_columns(
        with_columns(rolling_df, **{output_column: window.mean}),
        *timeline_df.columns,
        output_column,
    )


def summarize_performance(
    curves_df: DataFrame, keys: Sequence[str], risk_free_rate: float = 0.0
) -> DataFrame:
    """Aggregate :func:`with_curves` output to one row per series, with the :data:`METRICS` and ``benchmark_return``.

    ``risk_free_rate`` is an annual rate. ``avg_turnover`` is NULL if there is no ``turnover`` column.
    """
    excess_return = (
        f"avg(portfolio_ret) - {double(risk_free_rate / TRADING_DAYS_PER_YEAR)}"
    )
    sharpe = f"try_divide({excess_return}, stddev_samp(portfolio_ret)) * {double(math.sqrt(TRADING_DAYS_PER_YEAR))}"
    final_equity = latest_non_null("equity_curve")
    final_benchmark = f"coalesce({latest_non_null('benchmark_curve')}, 1D)"
    return aggregate_by(
        curves_df,
        keys,
        day_count="count(portfolio_ret)",
        sharpe=f"IF({varies('portfolio_ret')}, {sharpe}, NULL)",
        max_drawdown="min(drawdown)",
        avg_drawdown="avg(drawdown)",
        total_return=f"{final_equity} - 1",
        relative_return=f"{final_equity} - {final_benchmark}",
        avg_turnover=(
            "avg(turnover)" if "turnover" in curves_df.columns else "double(NULL)"
        ),
        benchmark_return=f"{final_benchmark} - 1",
    )


def drawdown_status(
    returns_df: DataFrame,
    keys: Sequence[str],
    previous_status_df: DataFrame | None = None,
) -> DataFrame:
    """Return the latest equity, peak equity, current drawdown and maximum drawdown of each ``portfolio_ret`` series.

    A series with a row in ``previous_status_df``, its status after all earlier returns, is updated incrementally.
    """
    non_null_df = with_columns(
        returns_df.where("portfolio_ret IS NOT NULL"), benchmark_ret="double(NULL)"
    )
    growth_df = with_curves(non_null_df, keys).selectExpr(
        *keys, "trade_date", "equity_curve AS growth"
    )
    if previous_status_df is None:
        with_status_df = with_columns(
            growth_df,
            **dict.fromkeys(
                ("day_count", "equity", "peak_equity", "max_drawdown"), "NULL"
            ),
        )
    else:
        with_status_df = growth_df.join(previous_status_df, list(keys), "left")
    curves_df = with_columns(with_status_df, equity="coalesce(equity, 1D) * growth")
    with_peak_df = with_columns(
        curves_df,
        peak_equity=f"greatest(peak_equity, {SeriesWindow(tuple(keys)).running('max(equity)')})",
    )
    return aggregate_by(
        with_columns(with_peak_df, drawdown=simple_return("equity", "peak_equity")),
        keys,
        day_count="count(*) + coalesce(max(day_count), 0)",
        last_date="max(trade_date)",
        equity="max_by(equity, trade_date)",
        peak_equity="max(peak_equity)",
        drawdown="max_by(drawdown, trade_date)",
        max_drawdown="least(min(drawdown), min(max_drawdown))",
    )
