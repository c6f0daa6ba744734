"""Exponential moving averages (EMAs) and MACD as native window sums.

The recurrence ``e = a * x + (1 - a) * previous e`` is not a window aggregate, but its closed form is: a cumulative sum
of ``x`` divided by the cumulative decay, then multiplied by the current row's decay. The scaled values would overflow
on a long series, so the sum restarts in blocks of rows, and each block adds the decayed final value of the previous
block. Blocks are long enough that older rows have a weight below 1e-20, which is beyond double precision. Avoiding
Python UDFs preserves the panel's partitioning and lets Catalyst prune the EMAs from queries that do not use them.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from panelspark.functions.frames import select_columns, quote_identifier, with_columns
from panelspark.functions.scalars import double
from panelspark.functions.series import BY_ASSET, SeriesWindow

# State columns needed to resume MACD incrementally without reading earlier rows.
MACD_STATE = ("ema_fast", "ema_slow", "macd_signal")

MACD_HISTOGRAM = "macd - macd_signal"

_MIN_DECAY_SCALE = 1e-200


def smoothing_factor(span: int) -> float:
    """Return the weight of the latest value in an EMA with the given span."""
    if span < 1:
        raise ValueError(
            f"The span of an exponential average must be at least 1, not {span}."
        )
    return 2 / (span + 1)


def _safe_block_size(decay: float) -> int:
    """Return the largest safe block size, rounded down to a power of ten so common spans share blocks and a sort."""
    return 10 ** int(math.log10(math.log(_MIN_DECAY_SCALE) / math.log(decay)))


def _with_emas(
    indexed_df: DataFrame, value_expr: str, spans: Mapping[str, int]
) -> DataFrame:
    """Add one EMA of ``value_expr`` per entry in ``spans``. Requires a zero-based ``_index`` column.

    Each EMA is seeded from the first row: its existing EMA column if present and non-NULL, otherwise ``value_expr``.
    """
    block_exprs = {}
    scale_exprs = {}
    block_ema_exprs = {}
    ema_exprs = {}
    for name, span in spans.items():
        alpha = smoothing_factor(span)
        if span == 1:
            ema_exprs[name] = value_expr
            continue
        block_size = _safe_block_size(1 - alpha)
        decay = double(1 - alpha)
        block_col = f"_block_{block_size}"
        scale_col = f"_scale_{span}"
        block_ema_col = f"_within_{len(ema_exprs)}"
        if block_col not in indexed_df.columns:
            block_exprs[block_col] = f"_index DIV {block_size}"
        scale_exprs[scale_col] = f"pow({decay}, _index % {block_size})"
        initial_value = (
            f"coalesce({quote_identifier(name)}, {value_expr})"
            if name in indexed_df.columns
            else value_expr
        )
        scaled_sum = f"sum(IF(_index = 0, {initial_value}, {double(alpha)} * {value_expr}) / {scale_col})"
        block_ema_exprs[block_ema_col] = (
            f"{scale_col} * {SeriesWindow(('asset', block_col)).running(scaled_sum)}"
        )
        block_end = (
            f"IF(_index % {block_size} = {block_size - 1}, {block_ema_col}, NULL)"
        )
        previous_block_ema = SeriesWindow(
            ("asset",), f"{block_col}, trade_date"
        ).previous_known(block_end)
        ema_exprs[name] = (
            f"{block_ema_col} + coalesce({previous_block_ema}, 0D) * {scale_col} * {decay}"
        )
    return with_columns(
        with_columns(
            with_columns(indexed_df, **block_exprs, **scale_exprs), **block_ema_exprs
        ),
        **ema_exprs,
    )


def _with_row_index(panel: DataFrame) -> DataFrame:
    return with_columns(panel, _index=f"{BY_ASSET.row_number()} - 1")


def with_ema(panel: DataFrame, column: str, span: int, name: str = "ema") -> DataFrame:
    """Add the per-asset EMA of a column, seeded with the asset's first value. The column must not contain NULLs."""
    return select_columns(
        _with_emas(_with_row_index(panel), quote_identifier(column), {name: span}),
        *panel.columns,
        name,
    )


def with_macd(
    panel: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Add ``ema_fast``, ``ema_slow``, their difference ``macd``, its EMA ``macd_signal`` and ``macd_hist``.

    If an asset's first row contains :data:`MACD_STATE`, the calculation resumes from it and matches a full recompute.
    """
    ema_df = _with_emas(
        _with_row_index(panel), "close_price", {"ema_fast": fast, "ema_slow": slow}
    )
    signal_df = _with_emas(
        with_columns(ema_df, macd="ema_fast - ema_slow"),
        "macd",
        {"macd_signal": signal},
    )
    result = with_columns(signal_df, macd_hist=MACD_HISTOGRAM)
    return select_columns(
        result,
        *panel.columns,
        "ema_fast",
        "ema_slow",
        "macd",
        "macd_signal",
        "macd_hist",
    )
