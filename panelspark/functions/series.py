"""Window expressions over daily time series.

A series has one row per date, so each window partition is bounded by the number of dates however large the table
grows. These windows are only safe under that assumption: always deduplicate rows with an aggregation first.
"""

from dataclasses import dataclass

from panelspark.columns import PAIR_COLUMNS


@dataclass(frozen=True)
class SeriesWindow:
    """A window spec partitioned by ``keys`` and sorted by ``order``. Its expressions share one shuffle and sort."""

    keys: tuple[str, ...]
    order: str = "trade_date"

    def _over(self, frame_clause: str = "") -> str:
        partition_clause = f"PARTITION BY {', '.join(self.keys)} " if self.keys else ""
        return f"OVER ({partition_clause}ORDER BY {self.order} {frame_clause})"

    def row_number(self) -> str:
        """Return the 1-based row number within the partition."""
        return f"row_number() {self._over()}"

    def lag(self, expr: str, offset: int = 1, default: str = "NULL") -> str:
        """Return the value ``offset`` rows before the current row, or ``default`` if there is no such row."""
        return f"lag({expr}, {offset}, {default}) {self._over()}"

    def lead(self, expr: str, offset: int = 1) -> str:
        """Return the value ``offset`` rows after the current row."""
        return f"lead({expr}, {offset}) {self._over()}"

    def previous_known(self, expr: str) -> str:
        """Return the last non-null value before the current row."""
        return f"lag({expr}) IGNORE NULLS {self._over()}"

    def next_known(self, expr: str) -> str:
        """Return the first non-null value after the current row, in one pass and without a descending sort."""
        return f"lead({expr}) IGNORE NULLS {self._over()}"

    def running(self, agg_expr: str) -> str:
        """Aggregate over all preceding rows and the current row."""
        return f"{agg_expr} {self._over('ROWS UNBOUNDED PRECEDING')}"

    def earlier(self, agg_expr: str) -> str:
        """Aggregate over all preceding rows, excluding the current row."""
        return f"{agg_expr} {self._over('ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"

    def trailing(self, agg_expr: str, window_size: int) -> str:
        """Aggregate over the last ``window_size`` rows, including the current row (fewer at the series start)."""
        return f"{agg_expr} {self._over(f'ROWS {window_size - 1} PRECEDING')}"

    def whole(self, agg_expr: str) -> str:
        """Aggregate over the entire partition."""
        return f"{agg_expr} {self._over('ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')}"


BY_ASSET = SeriesWindow(("asset",))
BY_PAIR = SeriesWindow(PAIR_COLUMNS)
