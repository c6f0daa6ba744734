"""Data quality checks and summary statistics for raw bars, cleaned panels and feature matrices."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelspark.columns import OHLCV_COLUMNS, KEY_COLUMNS
from panelspark.functions.aggregates import clipped_correlation, varies
from panelspark.functions.frames import (
    broadcast_if_small,
    select_columns,
    quote_identifier,
    aggregate_by,
    top_n_rows,
    with_columns,
)
from panelspark.functions.scalars import (
    finite_or_null,
    is_weekday,
    text,
    count_weekdays_before,
)
from panelspark.functions.series import BY_ASSET
from panelspark.operators.cleaning import ALL_COLUMNS_MASK, VALID_COLUMNS_MASK


def assess_quality(bars_df: DataFrame) -> DataFrame:
    """Summarise a raw panel in one row: size, date range, NULL or NaN rate per column and zero-volume bar count."""
    missing_rate_exprs = {
        f"missing_{name.removesuffix('_price')}": f"avg(double({name} IS NULL OR isnan({name})))"
        for name in OHLCV_COLUMNS
    }
    return aggregate_by(
        bars_df,
        [],
        row_count="count(*)",
        asset_count="count(DISTINCT asset)",
        date_start="min(trade_date)",
        date_end="max(trade_date)",
        missing_date="avg(double(trade_date IS NULL))",
        **missing_rate_exprs,
        zero_volume_days="count_if(volume <= 0)",
    )


def coverage(panel_df: DataFrame) -> DataFrame:
    """Return the first date, last date and bar count for each asset."""
    return aggregate_by(
        panel_df,
        ["asset"],
        first_date="min(trade_date)",
        last_date="max(trade_date)",
        bar_count="count(*)",
    )


def cleaning_impact(bars_df: DataFrame, order_column: str = "seq") -> DataFrame:
    """Report, per asset of a raw panel, the rows cleaning drops, the weekdays it fills and whether the asset is kept."""
    first_value_exprs = {
        name: f"min_by({finite_or_null(name)}, {order_column})"
        for name in OHLCV_COLUMNS
    }
    daily_df = with_columns(
        aggregate_by(bars_df, KEY_COLUMNS, copies="count(*)", **first_value_exprs),
        weekday_no=f"IF({is_weekday('trade_date')}, {count_weekdays_before('trade_date')}, NULL)",
    )
    asset_stats_df = aggregate_by(
        with_columns(
            daily_df, gap=f"weekday_no - {BY_ASSET.previous_known('weekday_no')} - 1"
        ),
        ["asset"],
        raw_rows="sum(copies)",
        undated_rows="sum(IF(trade_date IS NULL, copies, 0))",
        dates="count(trade_date)",
        weekdays="count(weekday_no)",
        grid_start=count_weekdays_before("min(trade_date)"),
        grid_stop=count_weekdays_before("date_add(max(trade_date), 1)"),
        first_weekday="min(weekday_no)",
        last_weekday="max(weekday_no)",
        inner_gap="max(gap)",
        is_kept=f"{VALID_COLUMNS_MASK} = {ALL_COLUMNS_MASK}",
    )
    longest_gap = (
        "greatest(first_weekday - grid_start, inner_gap, grid_stop - last_weekday - 1)"
    )
    return with_columns(
        asset_stats_df, grid_days="coalesce(grid_stop - grid_start, 0)"
    ).selectExpr(
        "asset",
        "raw_rows",
        "undated_rows",
        "raw_rows - undated_rows - dates AS repeated_rows",
        "dates - weekdays AS weekend_days",
        "grid_days",
        "grid_days - weekdays AS absent_days",
        f"coalesce({longest_gap}, grid_days) AS longest_gap",
        "is_kept",
    )


def first_assets(panel_df: DataFrame, count: int) -> DataFrame:
    """Return all rows of the first ``count`` assets, ordered by name."""
    assets_df = panel_df.select("asset").distinct().orderBy("asset").limit(count)
    return panel_df.join(broadcast_if_small(assets_df, count), "asset", "left_semi")


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its mean, sample standard deviation, min and max, computed in a single pass."""
    statistics = {
        "mean_value": "avg",
        "std_value": "stddev_samp",
        "min_value": "min",
        "max_value": "max",
    }
    struct_exprs = []
    for name in columns:
        fields = (
            f"{function}(double({quote_identifier(name)})) AS {field}"
            for field, function in statistics.items()
        )
        struct_exprs.append(f"struct({text(name)} AS feature, {', '.join(fields)})")
    return aggregate_by(df, [], rows=f"array({', '.join(struct_exprs)})").selectExpr(
        "inline(rows)"
    )


def describe_highest_variance_columns(
    df: DataFrame, columns: Sequence[str], count: int
) -> DataFrame:
    """Return the :func:`describe_columns` statistics for the ``count`` columns with the highest standard deviation."""
    stats_df = describe_columns(df, columns).where("std_value IS NOT NULL")
    ranked_df = top_n_rows(stats_df, count, ["-std_value", "feature"], "std_rank")
    return select_columns(ranked_df, "feature", "std_rank", *stats_df.columns)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair in a small set of columns, using complete rows only."""
    covariance_exprs = {}
    for (i, name_a), (j, name_b) in itertools.combinations_with_replacement(
        enumerate(map(quote_identifier, columns)), 2
    ):
        covariance = f"covar_pop({name_a}, {name_b})"
        covariance_exprs[f"cov_{i}_{j}"] = (
            f"IF({varies(name_a)}, {covariance}, NULL)" if i == j else covariance
        )
    cells = []
    for (i, name_a), (j, name_b) in itertools.product(
        enumerate(map(text, columns)), repeat=2
    ):
        correlation = (
            f"try_divide(cov_{min(i, j)}_{max(i, j)}, sqrt(cov_{i}_{i} * cov_{j}_{j}))"
        )
        cells.append(f"{name_a}, {name_b}, {correlation}")
    covariances_df = aggregate_by(
        df.dropna(subset=list(map(quote_identifier, columns))), [], **covariance_exprs
    )
    matrix_df = covariances_df.selectExpr(
        f"stack({len(cells)}, {', '.join(cells)}) AS (feature_a, feature_b, correlation)"
    )
    return with_columns(matrix_df, correlation=clipped_correlation("correlation"))
