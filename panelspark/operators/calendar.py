"""Operators on a table's distinct dates, which are bounded at 366 per year regardless of row count."""

import datetime
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from panelspark.functions.frames import aggregate_by, with_columns
from panelspark.functions.scalars import date, is_in_dates, utc_date, week_end

CLOSING_DELAY = datetime.timedelta(hours=6)


def days_before(day: datetime.date, days: int) -> datetime.date:
    """Subtract ``days`` from a date, clamping the result to ``datetime.date.min``."""
    return datetime.date.fromordinal(max(day.toordinal() - days, 1))


def arrival_date_expr(closing_delay: datetime.timedelta = CLOSING_DELAY) -> str:
    """Return a SQL expression for a row's arrival date. The daily cutoff is ``closing_delay`` after midnight UTC."""
    return utc_date(
        f"received_at - INTERVAL {closing_delay.total_seconds():.0f} SECONDS"
    )


def trading_dates(df: DataFrame) -> list[datetime.date]:
    """Collect the distinct trade dates in ascending order."""
    return sorted(
        row.trade_date for row in df.select("trade_date").dropna().distinct().collect()
    )


def filter_by_dates(df: DataFrame, dates: Sequence[datetime.date]) -> DataFrame:
    """Filter to the given dates. The date range is pushed down to the scan, so files outside it are skipped."""
    return df.where(is_in_dates("trade_date", dates))


def nth_date(dates: Sequence[datetime.date], position: int) -> datetime.date | None:
    """Return the date at the 1-based ``position``, or None if it is out of range."""
    return dates[position - 1] if 1 <= position <= len(dates) else None


def weekly_rebalance_dates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``trade_date`` of each week with data. Weeks end on Monday, so this is normally a Tuesday."""
    dates_df = with_columns(
        df.select(*by, "trade_date").distinct(), week_end=week_end("trade_date")
    )
    return aggregate_by(dates_df, [*by, "week_end"], trade_date="min(trade_date)")


@dataclass(frozen=True)
class SplitBounds:
    """Inclusive end dates of the training and validation splits; None if there are too few dates for a split."""

    train_end: datetime.date | None
    val_end: datetime.date | None

    def label(self, df: DataFrame) -> DataFrame:
        """Add a ``split_name`` column with the value train, val or test."""
        train_end = date(self.train_end)
        val_end = date(self.val_end)
        split_expr = f"IF(trade_date <= {train_end}, 'train', IF(trade_date <= {val_end}, 'val', 'test'))"
        return with_columns(df, split_name=split_expr)

    def train(self, df: DataFrame) -> DataFrame:
        """Return the training rows, using a filter that supports predicate pushdown."""
        return df.where(f"trade_date <= {date(self.train_end)}")

    def val(self, df: DataFrame) -> DataFrame:
        """Return the validation rows."""
        train_val_df = df.where(f"trade_date <= {date(self.val_end)}")
        return (
            train_val_df.where(f"trade_date > {date(self.train_end)}")
            if self.train_end
            else train_val_df
        )

    def test(self, df: DataFrame) -> DataFrame:
        """Return the test rows."""
        return df.where(f"trade_date > {date(self.val_end)}") if self.val_end else df


def split_bounds(
    df: DataFrame, train_ratio: float = 0.6, val_ratio: float = 0.2
) -> SplitBounds:
    """Split the distinct dates chronologically, so each date belongs to one split and there is no look-ahead."""
    train_fraction = Fraction(str(train_ratio))
    val_fraction = Fraction(str(val_ratio))
    if train_fraction <= 0 or val_fraction < 0 or train_fraction + val_fraction > 1:
        raise ValueError(
            f"Cannot split dates into {train_ratio} for training and {val_ratio} for validation."
        )
    dates = trading_dates(df)
    end_positions = (
        math.floor(len(dates) * fraction)
        for fraction in (train_fraction, train_fraction + val_fraction)
    )
    return SplitBounds(*(nth_date(dates, position) for position in end_positions))
