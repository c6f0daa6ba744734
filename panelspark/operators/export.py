"""Pivot close prices into a date-by-asset matrix for external tools. Within Spark, prefer the long-format panel."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelspark.functions.frames import broadcast_if_small, aggregate_by, with_columns
from panelspark.operators.ranks import with_position

BLOCK_ASSETS = 4096


def _assemble_close_arrays(
    segments: DataFrame, keys: Sequence[str], length_expr: str
) -> DataFrame:
    """Concatenate each group's ``closes`` segments at their ``start`` offsets, padding the gaps with NULL."""
    grouped = aggregate_by(
        segments,
        keys,
        asset_count="sum(asset_count)",
        runs="sort_array(collect_list(struct(start, closes)))",
    )

    def null_padding(segment: str, stop: str) -> str:
        return f"array_repeat(double(NULL), int({stop} - coalesce({segment}.start + size({segment}.closes), 0)))"

    padded_expr = f"transform(runs, (run, index) -> concat({null_padding('get(runs, index - 1)', 'run.start')}, run.closes))"
    closes_expr = f"concat(flatten({padded_expr}), {null_padding('element_at(runs, -1)', length_expr)})"
    return grouped.selectExpr(*keys, "asset_count", f"{closes_expr} AS closes")


@dataclass(frozen=True)
class CloseMatrix:
    """A date-by-asset close matrix. ``assets`` maps each asset to its zero-based column ``position``, in name order.

    ``blocks`` stores the matrix in blocks of bounded width: each row has one date's ``closes`` from offset ``start``.
    """

    assets: DataFrame
    blocks: DataFrame
    width: int

    def rows(self) -> DataFrame:
        """Return one row per date, with an array of all assets' closes and the count of non-NULL values."""
        return _assemble_close_arrays(self.blocks, ["trade_date"], str(self.width))


def close_matrix(
    closes: DataFrame, assets_per_block: int = BLOCK_ASSETS
) -> CloseMatrix:
    """Pivot a materialized table of closes that is unique by asset and date. Missing closes are NULL."""
    assets = with_position(closes.select("asset").distinct(), ["asset"], "position")
    width = assets.count()
    cells = closes.join(broadcast_if_small(assets, 2 * width), "asset").selectExpr(
        "trade_date",
        f"position - position % {assets_per_block} AS block_start",
        f"position % {assets_per_block} AS start",
        "array(close_price) AS closes",
        "bigint(close_price IS NOT NULL) AS asset_count",
    )
    blocks = _assemble_close_arrays(
        cells,
        ["trade_date", "block_start"],
        f"least({assets_per_block}, {width} - block_start)",
    )
    return CloseMatrix(
        assets, with_columns(blocks, start="block_start").drop("block_start"), width
    )
