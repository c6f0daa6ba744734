"""Scalar SQL expressions. Missing and undefined values always evaluate to NULL, never NaN or an error."""

import datetime
from collections.abc import Sequence

INFINITY = "double('inf')"
NOT_A_NUMBER = "double('NaN')"

_UNIX_EPOCH = datetime.date(1970, 1, 1)


def double(value: float | None) -> str:
    """Format a SQL double literal. Spark would parse a bare ``0.2`` as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Format an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date(value: datetime.date | None) -> str:
    """Format a SQL date literal, which supports predicate pushdown to Parquet scans."""
    return "CAST(NULL AS date)" if value is None else f"DATE '{value.isoformat()}'"


def is_in_dates(date_expr: str, dates: Sequence[datetime.date]) -> str:
    """Return whether the date is in ``dates``. The range predicate is pushed down so that scans can skip files."""
    if not dates:
        return "false"
    epoch_days = ", ".join(str((day - _UNIX_EPOCH).days) for day in dates)
    return f"({date_expr} >= {date(min(dates))} AND {date_expr} <= {date(max(dates))} AND unix_date({date_expr}) IN ({epoch_days}))"


def finite_or_null(value: str) -> str:
    """Replace NaN and +/-infinity with NULL. Spark orders NaN above infinity, so one comparison covers all three."""
    return f"IF(abs({value}) < {INFINITY}, {value}, NULL)"


def simple_return(end: str, start: str) -> str:
    """Return the relative change from ``start`` to ``end``, or NULL if ``start`` is zero."""
    return f"(try_divide({end}, {start}) - 1)"


def utc_date(timestamp_expr: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400)))"


def is_weekday(date_expr: str) -> str:
    """Return whether the date falls on Monday to Friday."""
    return f"(weekday({date_expr}) < 5)"


def week_end(date_expr: str) -> str:
    """Return the Monday that ends the date's trading week, which runs from Tuesday to Monday."""
    return f"next_day(date_sub({date_expr}, 1), 'MON')"


def count_weekdays_before(date_expr: str) -> str:
    """Count the weekdays from 0001-01-01 (a Monday) up to, but excluding, the date."""
    elapsed_days = f"datediff({date_expr}, DATE '0001-01-01')"
    return f"(5 * ({elapsed_days} DIV 7) + least({elapsed_days} % 7, 5))"
