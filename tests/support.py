"""Helpers for building small inputs and comparing results."""

import contextlib
import datetime
import itertools
import os
from collections.abc import Iterator
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.frames import create_local_df
from panelspark.plans.definitions import build_query_sql
from panelspark.sources.filesystem import Folder
from panelspark.sources.stores import BatchTable
from panelspark.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
START_DATE = datetime.date(2024, 1, 1)
START_TIMESTAMP = datetime.datetime(2024, 1, 1, 12, tzinfo=datetime.UTC)


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(offset: int) -> datetime.date:
    """Return the date `offset` calendar days from START_DATE, which is a Monday."""
    return START_DATE + datetime.timedelta(days=offset)


def weekday(number: int) -> datetime.date:
    """Return the date `number` weekdays (Monday to Friday) from START_DATE."""
    return day(7 * (number // 5) + number % 5)


def frame(rows: list[tuple], schema: str) -> DataFrame:
    return create_local_df(SparkSession.active(), rows, schema)


def make_bar(
    seq: int,
    asset: str,
    date: datetime.date | None,
    close: float | None,
    volume: float | None = 100.0,
) -> tuple:
    """Build a raw OHLCV bar with the open, high and low derived from the close."""
    prices = [None] * 4 if close is None else [close, close + 1, close - 1, close]
    return (
        seq,
        asset,
        date,
        *prices,
        volume,
        START_TIMESTAMP + datetime.timedelta(minutes=seq),
    )


def bars(rows: list[tuple]) -> DataFrame:
    return frame(rows, SCHEMAS["price_bars"])


def make_weekday_bars(closes: dict[str, list[float]]) -> list[tuple]:
    """Build raw bars for consecutive weekdays in date order, skipping days whose close is None."""
    observations = sorted(
        (n, asset, x)
        for asset, series in closes.items()
        for n, x in enumerate(series)
        if x is not None
    )
    return [
        make_bar(seq, asset, weekday(n), float(close), 100.0 + seq % 7)
        for seq, (n, asset, close) in enumerate(observations)
    ]


def make_random_walk(seed: int, length: int) -> np.ndarray:
    return 100 * np.exp(np.random.default_rng(seed).normal(0, 0.01, length).cumsum())


def column(
    df: DataFrame, name: str, order_by: tuple[str, ...] = ("asset", "trade_date")
) -> list:
    return [row[name] for row in df.orderBy(*order_by).collect()]


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextlib.contextmanager
def _fail_at_call(number: int, *methods: tuple[type, str]) -> Iterator[None]:
    call_counter = itertools.count(1)

    def inject_failure(method):
        def wrapper(*args):
            if next(call_counter) >= number:
                raise Stopped
            return method(*args)

        return wrapper

    with contextlib.ExitStack() as patches:
        for cls, name in methods:
            patches.enter_context(
                mock.patch.object(cls, name, inject_failure(getattr(cls, name)))
            )
        yield


def fail_at_write(number: int) -> contextlib.AbstractContextManager:
    """Fail a job just before it commits its n-th write to a store, journal or batch table."""
    return _fail_at_call(number, (Folder, "write_text"), (BatchTable, "append"))


def fail_at_rename(number: int) -> contextlib.AbstractContextManager:
    """Fail a job before its n-th rename, which may leave a store with a mix of old and new monthly partitions."""
    return _fail_at_call(number, (Folder, "move"))


def compute_expected_rows(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(build_query_sql(query_name)))


def get_tolerance(query_name: str) -> float:
    """Return a query's comparison tolerance. Factor ranks need a looser one, as rounding can create or break ties."""
    return 1e-4 if query_name == "factor_ic_screen" else 1e-9


def _sort_rows(table: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas and sort by the non-float scalar columns, then by the rounded float columns."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    exact_columns = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    float_columns = [f.name for f in table.schema if pa.types.is_floating(f.type)]
    assert not any(
        np.isnan(table[name].drop_null().to_numpy()).any() for name in float_columns
    ), "NaN instead of NULL"
    pdf = table.to_pandas()
    return pdf.loc[
        pdf.round(6).sort_values([*exact_columns, *float_columns]).index
    ].reset_index(drop=True)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within `tolerance`."""
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    assert list(left.columns) == list(right.columns)
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for name in left.columns if len(left) else ():
        if left[name].dtype.kind == "f" or isinstance(left[name][0], np.ndarray):
            np.testing.assert_allclose(
                left[name].tolist(),
                right[name].tolist(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            mismatches = (left[name] != right[name]) & ~(
                left[name].isna() & right[name].isna()
            )
            assert (
                not mismatches.any()
            ), f"{name} differs:\n{left[mismatches].head()}\n{right[mismatches].head()}"
