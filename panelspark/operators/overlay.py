"""Add pair trades to a long/short portfolio as a hedged overlay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.columns import KEY_COLUMNS, PAIR_COLUMNS
from panelspark.functions.frames import aggregate_by, with_columns
from panelspark.functions.scalars import double


def allocate_by_half_life(pairs: DataFrame) -> DataFrame:
    """Assign each mean-reverting pair a ``capital_share`` of the overlay, inversely proportional to its ``half_life``.

    A spread that reverts twice as fast turns over its capital twice as often. Positions change at most once a day, so
    half-lives are floored at one day.
    """
    reversion_speeds = with_columns(
        pairs.where("half_life > 0"), _speed="1 / greatest(half_life, 1D)"
    )
    total_speed = reversion_speeds.selectExpr("sum(_speed)").scalar()
    return reversion_speeds.withColumn(
        "capital_share", F.col("_speed") / total_speed
    ).drop("_speed")


def overlay_weights(
    base: DataFrame,
    positions: DataFrame,
    allocations: DataFrame,
    overlay_share: float,
    gross_leverage: float,
    dollar_neutral: bool = False,
) -> DataFrame:
    """Compute ``base_weight``, ``overlay_weight`` and the combined ``weight`` on the base portfolio's dates.

    The overlay takes ``overlay_share`` of the gross leverage from the base portfolio, so total leverage never rises;
    capital allocated to a flat pair stays idle. The legs of an open position are sized by the hedge ratio to cancel
    their common move, which can leave it net long or short. ``dollar_neutral`` uses equal and opposite amounts instead.
    """
    if not 0 <= overlay_share <= 1:
        raise ValueError(
            f"overlay_share must lie between 0 and 1, not at {overlay_share}."
        )
    # Safe to broadcast: only one row per date.
    matched_positions = positions.join(
        F.broadcast(base.select("trade_date").distinct()), "trade_date", "left_semi"
    )
    open_positions = matched_positions.where("pair_position != 0").join(
        allocations.select(*PAIR_COLUMNS, "capital_share"), list(PAIR_COLUMNS)
    )
    capital = f"{double(overlay_share * gross_leverage)} * capital_share"
    notional_a, notional_b = (
        ("1D", "-1D") if dollar_neutral else ("close_a", "-hedge_ratio * close_b")
    )
    sized = with_columns(
        open_positions,
        units=f"try_divide(pair_position * {capital}, abs({notional_a}) + abs({notional_b}))",
    )
    legs = sized.selectExpr(
        "trade_date",
        "0D AS base_weight",
        f"stack(2, asset_a, units * {notional_a}, asset_b, units * {notional_b}) AS (asset, overlay_weight)",
    )
    combined = base.selectExpr(
        *KEY_COLUMNS, "weight AS base_weight", "0D AS overlay_weight"
    ).unionByName(legs)
    totals = aggregate_by(
        combined,
        KEY_COLUMNS,
        base_weight="sum(base_weight)",
        overlay_weight="coalesce(sum(overlay_weight), 0D)",
    )
    return with_columns(
        totals, weight=f"{double(1 - overlay_share)} * base_weight + overlay_weight"
    )
