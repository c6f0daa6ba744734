"""Quantiles for arbitrarily large groups.

Spark's exact ``percentile`` buffers all of a group's values in one task. This module instead uses quantile sketches to
narrow the range containing each quantile until it holds few enough values to sort. Values outside the range are only
counted, so no pass shuffles a large group's rows and ties add no cost, however many there are.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelspark.functions.aggregates import approx_quantile_grid, varies
from panelspark.functions.frames import (
    GroupSizes,
    broadcast_if_small,
    compute_group_sizes,
    attach_feature_names,
    quote_identifier,
    aggregate_by,
    unpivot_features,
    with_columns,
)
from panelspark.functions.scalars import INFINITY, double
from panelspark.sources.scratch import materialize

# Maximum number of values a task may buffer for sorting, shared by the groups Spark keeps in memory (up to 128).
MAX_SORTED_VALUES = 8_000_000
_GROUPS_IN_MEMORY = 128

# A narrowed range spans at most 4.5 grid cells, including the sketch's approximation error.
_GRID_CELLS = 512
_NARROWING_FACTOR = 100


def _quantile_position_expr(fraction: str) -> str:
    """Return SQL for the quantile's zero-based position, rounded to remove floating-point error such as 62.999999."""
    return f"round(({fraction}) * (value_count - 1), 9)"


def _range_aggregates(low: str, high: str) -> tuple[str, str]:
    """Return SQL for the count of values at or below ``low``, and for the values strictly between the bounds."""
    return (
        f"count_if(_value <= {low})",
        f"IF(_value > {low} AND _value < {high}, _value, NULL)",
    )


def _narrow_quantile_bounds(
    df: DataFrame,
    keys: Sequence[str],
    positions: Mapping[str, str],
    ranges: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Tighten each group's ``_low_<name>`` and ``_high_<name>``, keeping both neighbours of each quantile in range."""
    agg_exprs = {"value_count": "count(_value)"}
    bound_exprs = []
    for name, (low, high) in ranges.items():
        count_below, value_in_range = _range_aggregates(low, high)
        agg_exprs[f"_below_{name}"] = count_below
        agg_exprs[f"_inside_{name}"] = f"count({value_in_range})"
        agg_exprs[f"_grid_{name}"] = approx_quantile_grid(value_in_range, _GRID_CELLS)
        offset = f"(floor({positions[name]}) - _below_{name})"
        cells_per_value = f"{_GRID_CELLS} / greatest(_inside_{name}, 1)"
        low_index = f"greatest(least(floor({offset} * {cells_per_value}) - 1, {_GRID_CELLS}), -1)"
        high_index = f"least(greatest(ceil(({offset} + 2) * {cells_per_value}) + 1, 0), {_GRID_CELLS + 1})"
        bound_exprs.append(
            f"coalesce(get(_grid_{name}, int({low_index})), {low}) AS _low_{name}"
        )
        bound_exprs.append(
            f"coalesce(get(_grid_{name}, int({high_index})), {high}) AS _high_{name}"
        )
    return aggregate_by(df, df.drop("_value").columns, **agg_exprs).selectExpr(
        *keys, *bound_exprs
    )


def exact_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, str],
    sizes: GroupSizes | None = None,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return one row per group with linearly interpolated quantiles of a column and a ``varies`` (non-constant) flag.

    ``fractions`` maps each output name to a SQL expression between 0 and 1, which may reference the keys. Keys must not
    be NULL, and values must be finite or NULL. The input is scanned two or more times, so it should be cheap to read.
    Passing ``sizes``, either from :func:`compute_group_sizes` or as upper bounds, saves one scan.
    """
    positions = {
        name: _quantile_position_expr(fraction) for name, fraction in fractions.items()
    }
    return _values_at_positions(
        frame, keys, column, positions, sizes, max_sorted_values
    )


def order_statistics(
    frame: DataFrame,
    keys: Sequence[str],
    column: str,
    ranks: Mapping[str, str],
    sizes: GroupSizes | None = None,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Like :func:`exact_quantiles`, but return the values at the given ``ranks`` (1 to the group's ``value_count``)."""
    positions = {name: f"(({rank}) - 1)" for name, rank in ranks.items()}
    return _values_at_positions(
        frame, keys, column, positions, sizes, max_sorted_values
    ).drop("varies")


def _values_at_positions(
    frame: DataFrame,
    keys: Sequence[str],
    column: str,
    positions: Mapping[str, str],
    sizes: GroupSizes | None,
    max_sorted_values: int,
) -> DataFrame:
    values_df = frame.selectExpr(*keys, f"double({quote_identifier(column)}) AS _value")
    group_count, max_candidates = sizes or compute_group_sizes(values_df, keys)
    with_bounds_df = values_df
    ranges = {name: (f"-{INFINITY}", INFINITY) for name in positions}
    while max_candidates * min(group_count, _GROUPS_IN_MEMORY) > max_sorted_values:
        bounds_df = materialize(
            _narrow_quantile_bounds(with_bounds_df, keys, positions, ranges),
            "quantile-bounds",
        )
        with_bounds_df = values_df.join(
            broadcast_if_small(bounds_df, group_count * len(bounds_df.columns)),
            list(keys),
        )
        ranges = {name: (f"_low_{name}", f"_high_{name}") for name in positions}
        max_candidates //= _NARROWING_FACTOR

    agg_exprs = {"value_count": "count(_value)", "varies": varies("_value")}
    neighbour_exprs = {}
    quantile_exprs = []
    for name, (low, high) in ranges.items():
        count_below, value_in_range = _range_aggregates(low, high)
        agg_exprs[f"_below_{name}"] = count_below
        agg_exprs[f"_sorted_{name}"] = f"sort_array(collect_list({value_in_range}))"
        position = positions[name]
        for rounding in ("floor", "ceil"):
            offset = f"({rounding}({position}) - _below_{name})"
            neighbour_exprs[f"_{rounding}_{name}"] = (
                f"CASE WHEN value_count = 0 THEN NULL WHEN {offset} < 0 THEN {low} "
                f"WHEN {offset} < size(_sorted_{name}) THEN _sorted_{name}[int({offset})] ELSE {high} END"
            )
        quantile_exprs.append(
            f"_floor_{name} + ({position} % 1) * (_ceil_{name} - _floor_{name}) AS {name}"
        )
    per_group_df = aggregate_by(
        with_bounds_df, with_bounds_df.drop("_value").columns, **agg_exprs
    )
    return with_columns(per_group_df, **neighbour_exprs).selectExpr(
        *keys, *quantile_exprs, "varies"
    )


def approximate_percentiles(
    frame: DataFrame,
    columns: Sequence[str],
    percent_points: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return, per column and percentile, an observed value whose relative rank error is at most ``rank_error``."""
    fractions = ", ".join(double(point / 100) for point in percent_points)
    quantiles_df = aggregate_by(
        unpivot_features(frame, [], columns),
        ["feature_index"],
        value_count="count(value)",
        quantiles=f"percentile_approx(value, array({fractions}), {round(1 / rank_error)})",
    )
    stack_args = ", ".join(
        f"{point}, get(quantiles, {index})"
        for index, point in enumerate(percent_points)
    )
    unpivoted_df = attach_feature_names(quantiles_df, columns).selectExpr(
        "feature",
        "value_count",
        f"stack({len(percent_points)}, {stack_args}) AS (percent_point, quantile_value)",
    )
    return unpivoted_df.selectExpr(
        "feature",
        "percent_point",
        "coalesce(value_count, 0) AS value_count",
        "quantile_value",
    )
