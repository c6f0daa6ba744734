"""Rolling means and standard deviations at a fraction of the cost of plain sliding window frames.

Spark recomputes a sliding frame for every row, so a 63-row standard deviation takes 63 updates per row. This module
splits each window into equal subwindows: one short frame aggregates the subwindow ending at each row, and ``lag``
fetches the earlier ones. Windows with the same subwindow size share that frame. Unlike differencing cumulative sums,
pooling the subwindow means and variances loses no precision, and a constant window has a standard deviation of
exactly zero.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelspark.columns import EPSILON
from panelspark.functions.frames import with_columns
from panelspark.functions.scalars import NOT_A_NUMBER, double
from panelspark.functions.series import SeriesWindow

_MIN_SUBWINDOW_ROWS = 5


@dataclass(frozen=True)
class RollingWindow:
    """A trailing window over the last ``rows`` values of a column, including the current row.

    Statistics are NULL unless the window is full and contains no nulls. The expressions are only valid on a DataFrame
    returned by :func:`with_rolling_columns`.
    """

    column: str
    rows: int

    @property
    def part_rows(self) -> int:
        """The subwindow size: a divisor of the window size near its square root, balancing frame updates and lags."""
        min_size = min(self.rows, max(_MIN_SUBWINDOW_ROWS, math.isqrt(self.rows)))
        return next(
            size for size in range(min_size, self.rows + 1) if self.rows % size == 0
        )

    def part_columns(self, statistic: str) -> list[str]:
        """Return the names of the columns holding ``statistic`` for each subwindow, latest first."""
        return [
            f"_{statistic}_{self.part_rows}_{lag}_{self.column}"
            for lag in range(self.rows // self.part_rows)
        ]

    @property
    def _offsets(self) -> list[str]:
        """Each subwindow's mean minus the latest subwindow's mean; exactly zero for constant values."""
        means = self.part_columns("mean")
        return [f"({mean} - {means[0]})" for mean in means]

    def _over_parts(self, terms: list[str]) -> str:
        return f"(({' + '.join(terms)}) * {double(self.part_rows / self.rows)})"

    @property
    def mean(self) -> str:
        return f"nanvl({self.part_columns('mean')[0]} + {self._over_parts(self._offsets)}, NULL)"

    @property
    def deviation(self) -> str:
        """The sample standard deviation, from within- and between-subwindow variance. Requires at least two rows."""
        mean_offset = self._over_parts(self._offsets)
        squares = [
            *self.part_columns("variance"),
            *(f"{offset} * {offset}" for offset in self._offsets),
        ]
        variance = f"({self._over_parts(squares)} - {mean_offset} * {mean_offset}) * {double(self.rows / (self.rows - 1))}"
        return f"nanvl(sqrt({variance}), NULL)"

    @property
    def zscore(self) -> str:
        """The z-score of the current row; exactly 0 if the window is constant."""
        return f"IF({self.deviation} = 0, 0D, ({self.column} - {self.mean}) / ({self.deviation} + {EPSILON}))"


def with_rolling_columns(
    df: DataFrame, series: SeriesWindow, windows: Iterable[RollingWindow]
) -> DataFrame:
    """Add the intermediate columns that the windows' statistics depend on. Catalyst prunes any that are unused.

    Incomplete subwindows are NaN rather than NULL. Avoiding null checks keeps the generated code for many windows
    under the JVM's 8,000-byte method limit for JIT compilation.
    """
    latest_exprs, lagged_exprs = {}, {}
    for window in windows:
        size = window.part_rows
        subwindow_aggs = (
            series.trailing(f"{name}({window.column})", size)
            for name in ("count", "sum", "var_pop")
        )
        count, total, variance = subwindow_aggs
        for statistic, sql in (
            ("mean", f"IF({count} = {size}, {total} / {size}, NULL)"),
            ("variance", variance),
        ):
            latest_column, *lagged_columns = window.part_columns(statistic)
            latest_exprs[latest_column] = f"coalesce({sql}, {NOT_A_NUMBER})"
            for lag, name in enumerate(lagged_columns, 1):
                lagged_exprs[name] = series.lag(latest_column, lag * size, NOT_A_NUMBER)
    return with_columns(with_columns(df, **latest_exprs), **lagged_exprs)
