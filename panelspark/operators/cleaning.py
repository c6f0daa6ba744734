"""Clean raw price bars into a panel with one complete bar per asset and weekday."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.columns import OHLCV_COLUMNS, EPSILON, KEY_COLUMNS, PRICE_COLUMNS
from panelspark.functions.frames import (
    select_columns,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.functions.scalars import (
    double,
    finite_or_null,
    is_weekday,
    simple_return,
)
from panelspark.functions.series import BY_ASSET, SeriesWindow

DEFAULT_OUTLIER_Z = 8.0
MAX_CROWDED_ASSETS = 4096

# One bit per column, set when the value is valid. An asset can be filled only if its weekday rows cover every bit.
_VALID_VALUE_CHECKS = (
    *(f"{price} IS NOT NULL" for price in PRICE_COLUMNS),
    "volume > 0",
)
_VALID_VALUE_BITS = " + ".join(
    f"IF({check}, {2**bit}, 0)" for bit, check in enumerate(_VALID_VALUE_CHECKS)
)
VALID_COLUMNS_MASK = f"bit_or(IF({is_weekday('trade_date')}, {_VALID_VALUE_BITS}, 0))"
ALL_COLUMNS_MASK = 2 ** len(_VALID_VALUE_CHECKS) - 1

# A valid bar needs no filling and bounds interpolation: filled values never depend on bars beyond it.
IS_VALID_BAR = " AND ".join((is_weekday("trade_date"), *_VALID_VALUE_CHECKS))


def _null_non_finite_values(bars: DataFrame, order_column: str) -> DataFrame:
    require_columns(bars, (*KEY_COLUMNS, *OHLCV_COLUMNS, order_column), "raw panel")
    return with_columns(
        bars, **{name: finite_or_null(f"double({name})") for name in OHLCV_COLUMNS}
    )


def first_bars(
    bars: DataFrame, order_column: str = "seq", carry: Sequence[str] = ()
) -> DataFrame:
    """Keep the first bar received per asset and date, setting non-finite values to NULL and dropping undated rows.

    ``order_column`` must be unique within a key. Map-side aggregation removes duplicates before the shuffle, so a feed
    that repeatedly resends one asset does not cause skew. The ``carry`` columns are taken from the retained row.
    """
    dated_df = _null_non_finite_values(bars, order_column).where(
        "trade_date IS NOT NULL"
    )
    first_value_exprs = {
        name: f"min_by({name}, {order_column})" for name in (*OHLCV_COLUMNS, *carry)
    }
    return aggregate_by(
        dated_df,
        KEY_COLUMNS,
        **{order_column: f"min({order_column})"},
        **first_value_exprs,
    )


def deduplicate_bars_by_asset(bars: DataFrame, order_column: str = "seq") -> DataFrame:
    """Deduplicate like :func:`first_bars`, but partition by asset so downstream per-asset steps reuse the shuffle.

    ``bars`` should be materialised. Only skewed assets, those with more rows than days in their date range, are
    pre-aggregated, so the rows an asset sends to a task remain bounded by its date range. If more than
    ``MAX_CROWDED_ASSETS`` assets are skewed, this falls back to :func:`first_bars`.
    """
    dated_df = select_columns(
        _null_non_finite_values(bars, order_column),
        *KEY_COLUMNS,
        order_column,
        *OHLCV_COLUMNS,
    ).where("trade_date IS NOT NULL")
    asset_stats = aggregate_by(
        dated_df,
        ["asset"],
        is_crowded="count(*) > datediff(max(trade_date), min(trade_date)) + 1",
    )
    skewed_assets = [
        row.asset
        for row in asset_stats.where("is_crowded").take(MAX_CROWDED_ASSETS + 1)
    ]
    if len(skewed_assets) > MAX_CROWDED_ASSETS:
        return first_bars(bars, order_column)
    is_skewed = F.col("asset").isin(
        [name for name in skewed_assets if name is not None]
    )
    needs_preaggregation = is_skewed | F.expr(
        f"asset IS NULL OR {order_column} IS NULL"
    )
    reduced_df = dated_df.where(~needs_preaggregation).unionByName(
        first_bars(bars.where(needs_preaggregation), order_column)
    )
    previous_date = SeriesWindow(
        ("asset",), f"trade_date, {order_column} NULLS LAST"
    ).lag("trade_date")
    flagged_df = with_columns(
        reduced_df.repartition("asset"), _is_copy=f"trade_date <=> {previous_date}"
    )
    return flagged_df.where("NOT _is_copy").drop("_is_copy")


def deduplicate_bars_with_revisions(
    bars: DataFrame, order_column: str = "seq"
) -> DataFrame:
    """Deduplicate like :func:`first_bars`, and count each key's rows and how many differ from the retained row."""
    dated_df = _null_non_finite_values(bars, order_column).where(
        "trade_date IS NOT NULL"
    )
    versions = aggregate_by(
        dated_df,
        (*KEY_COLUMNS, *OHLCV_COLUMNS),
        **{order_column: f"min({order_column})"},
        copies="count(*)",
    )
    return aggregate_by(
        versions,
        KEY_COLUMNS,
        **{order_column: f"min({order_column})"},
        **{name: f"min_by({name}, {order_column})" for name in OHLCV_COLUMNS},
        copy_count="sum(copies)",
        revised_count=f"sum(copies) - min_by(copies, {order_column})",
    )


def mask_outliers(bars: DataFrame, z_threshold: float = DEFAULT_OUTLIER_Z) -> DataFrame:
    """Set outlier prices to NULL, and add ``daily_return``, ``robust_z`` and ``is_outlier``.

    A bar is an outlier if its return is more than ``z_threshold`` median absolute deviations from the asset's median
    return. ``bars`` must have one row per asset and date. The rebound after a spike is usually masked as well.
    """
    forward_filled_df = with_columns(
        bars, _close=BY_ASSET.running("last(close_price, true)")
    )
    returns_df = with_columns(
        forward_filled_df, daily_return=simple_return("_close", BY_ASSET.lag("_close"))
    )
    centred_df = with_columns(
        returns_df,
        _excess=f"daily_return - {BY_ASSET.whole('percentile(daily_return, 0.5)')}",
    )
    mad_expr = BY_ASSET.whole("percentile(abs(_excess), 0.5)")
    scored_df = with_columns(centred_df, robust_z=f"_excess / ({mad_expr} + {EPSILON})")
    flagged_df = with_columns(
        scored_df, is_outlier=f"coalesce(abs(robust_z) > {double(z_threshold)}, false)"
    )
    masked_df = with_columns(
        flagged_df,
        **{price: f"IF(is_outlier, NULL, {price})" for price in PRICE_COLUMNS},
    )
    return masked_df.drop("_close", "_excess")


def weekday_grid(bars: DataFrame, values: Sequence[str] = OHLCV_COLUMNS) -> DataFrame:
    """Expand each asset to one row per weekday in its date range. Weekend bars only extend the range.

    Each bar is exploded into the days up to the next bar, which avoids a join to a calendar table. On generated rows
    the ``values`` columns are NULL and all other columns are copied from the source bar.
    """
    gaps_df = with_columns(
        bars, _days=f"coalesce(datediff({BY_ASSET.lead('trade_date')}, trade_date), 1)"
    )
    exploded_df = with_columns(
        with_columns(gaps_df, _offset="explode(sequence(0, _days - 1))"),
        trade_date="date_add(trade_date, _offset)",
        **{name: f"IF(_offset = 0, {name}, NULL)" for name in values},
    )
    return exploded_df.where(is_weekday("trade_date")).drop("_days", "_offset")


def _neighbour_window_exprs(values: Sequence[str]) -> dict[str, str]:
    """Build window expressions for each column's previous and next non-NULL values and their dates."""
    window_exprs = {}
    for name in values:
        window_exprs[f"_{name}_before"] = BY_ASSET.running(f"last({name}, true)")
        window_exprs[f"_{name}_since"] = BY_ASSET.running(
            f"max(IF({name} IS NULL, NULL, trade_date))"
        )
        dated_value = f"IF({name} IS NULL, NULL, struct(trade_date, {name} AS value))"
        window_exprs[f"_{name}_after"] = BY_ASSET.next_known(dated_value)
    return window_exprs


def _interpolation_expr(column: str) -> str:
    prev_value = f"_{column}_before"
    prev_date = f"_{column}_since"
    next_point = f"_{column}_after"
    delta = f"({next_point}.value - {prev_value}) * datediff(trade_date, {prev_date}) / datediff({next_point}.trade_date, {prev_date})"
    return (
        f"coalesce({column}, {prev_value} + {delta}, {prev_value}, {next_point}.value)"
    )


def interpolate(panel: DataFrame, values: Sequence[str]) -> DataFrame:
    """Linearly interpolate NULLs by calendar day, back-filling an asset's leading and forward-filling trailing NULLs.

    An interpolated value depends on the next non-NULL value, which introduces look-ahead up to the length of the gap.
    """
    fill_exprs = {name: _interpolation_expr(name) for name in values}
    return select_columns(
        with_columns(
            with_columns(panel, **_neighbour_window_exprs(values)), **fill_exprs
        ),
        *panel.columns,
    )


def repair_volume(panel: DataFrame) -> DataFrame:
    """Treat zero and negative volumes as missing, and interpolate them."""
    return interpolate(
        with_columns(panel, volume="IF(volume > 0, volume, NULL)"), ["volume"]
    )


def fill_panel(bars: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Fill gaps in bars that are already unique per asset and date. The ``carry`` columns are NULL on generated rows.

    Equivalent to applying :func:`interpolate` to the :func:`weekday_grid` and dropping assets that have an all-NULL
    price column or no positive volume. A generated row has the same non-NULL neighbours as the preceding bar, so one
    window pass over the bars covers all three steps.
    """
    # Repartition and sort first to keep the many window input columns out of the shuffle and the sort.
    sorted_df = bars.repartition("asset").sortWithinPartitions(*KEY_COLUMNS)
    masked_df = with_columns(
        sorted_df,
        **{
            name: f"IF({is_weekday('trade_date')}, {name}, NULL)"
            for name in OHLCV_COLUMNS
        },
    )
    windowed_df = with_columns(
        masked_df,
        _anchored=BY_ASSET.whole(VALID_COLUMNS_MASK),
        **_neighbour_window_exprs(OHLCV_COLUMNS),
    )
    grid_df = weekday_grid(windowed_df, (*OHLCV_COLUMNS, *carry)).where(
        f"_anchored = {ALL_COLUMNS_MASK}"
    )
    filled_df = with_columns(
        grid_df, **{name: _interpolation_expr(name) for name in OHLCV_COLUMNS}
    )
    return repair_volume(
        select_columns(filled_df, *KEY_COLUMNS, *OHLCV_COLUMNS, *carry)
    )


def clean_bars(
    bars: DataFrame,
    order_column: str = "seq",
    outlier_z: float | None = None,
    stored: bool = False,
) -> DataFrame:
    """Return a clean panel with no duplicates, missing weekdays, NULLs or non-positive volumes.

    Price jumps are preserved unless ``outlier_z`` is set, in which case outliers are replaced by interpolation and
    flagged in ``was_masked``. Set ``stored`` if ``bars`` is materialised and cheap to rescan: rows are then counted
    per asset first, which saves one of the two shuffles.
    """
    deduplicated_df = (
        deduplicate_bars_by_asset(bars, order_column)
        if stored
        else first_bars(bars, order_column)
    )
    if outlier_z is None:
        return fill_panel(deduplicated_df)
    filled_df = fill_panel(
        mask_outliers(deduplicated_df, outlier_z), carry=["is_outlier"]
    )
    return filled_df.selectExpr(
        *KEY_COLUMNS, *OHLCV_COLUMNS, "coalesce(is_outlier, false) AS was_masked"
    )
