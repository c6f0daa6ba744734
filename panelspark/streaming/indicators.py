"""Stateful, append-only streaming jobs for accepted closes, MACD and pair positions.

Bars must arrive in ``seq`` order. A bar is accepted if it has a weekday date and a finite close, and its date is later
than that of every previously accepted bar for the same asset.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelspark.columns import EPSILON, PAIR_COLUMNS
from panelspark.functions.frames import aggregate_by
from panelspark.functions.scalars import finite_or_null, is_weekday
from panelspark.operators.exponential import smoothing_factor
from panelspark.operators.pairs import ZSCORE_ROWS, Thresholds, join_bars_to_pairs
from panelspark.sources.scratch import materialize
from panelspark.streaming.base import StreamJob

MACD_COLUMNS = ("ema_fast", "ema_slow", "macd", "macd_signal", "macd_hist")

# Dates are encoded as epoch days. This sentinel precedes every valid date, so a bar with it is never accepted.
_NO_DATE_SENTINEL = -(2**31) + 1

# Approximate number of rows a task buffers at a time, which is still about 100 times the bar count of one asset.
_DEDUP_BUFFER_ROWS = 250_000


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first occurrence of each bar in a partition and sum its ``copies``. Later duplicates are never accepted.

    This replaces a partial aggregation, which Spark does not allow before an arbitrary stateful operator. The buffer
    is bounded, so a bar may be emitted once per flush; the per-asset state function rejects all but the first.
    """

    def deduplicate_buffer(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = (
            pa.Table.from_batches(buffer)
            .sort_by("seq")
            .group_by(["asset", "day"], use_threads=False)
        )
        deduplicated = grouped.aggregate(
            [("seq", "min"), ("close", "first"), ("copies", "sum")]
        )
        return pa.table(deduplicated.columns, schema=buffer[0].schema).to_batches()

    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= _DEDUP_BUFFER_ROWS:
            yield from deduplicate_buffer(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield from deduplicate_buffer(buffer)


def _compute_incremental_ema(
    values: np.ndarray, span: int, previous_ema: list[float]
) -> np.ndarray:
    seeded_values = pd.Series(np.concatenate([previous_ema, values]))
    return (
        seeded_values.ewm(alpha=smoothing_factor(span), adjust=False)
        .mean()
        .to_numpy()[len(previous_ema) :]
    )


def _compute_incremental_macd(
    closes: np.ndarray, spans: tuple[int, int, int], last_row: list[float]
) -> list[np.ndarray]:
    """Compute the :data:`MACD_COLUMNS` for new closes, continuing from the asset's last row if there is one."""
    fast_ema = _compute_incremental_ema(closes, spans[0], last_row[0:1])
    slow_ema = _compute_incremental_ema(closes, spans[1], last_row[1:2])
    signal = _compute_incremental_ema(fast_ema - slow_ema, spans[2], last_row[3:4])
    return [
        fast_ema,
        slow_ema,
        fast_ema - slow_ema,
        signal,
        fast_ema - slow_ema - signal,
    ]


def _extract_sorted_columns(
    chunks: Iterable[pd.DataFrame], sort_column: str, *columns: str
) -> list[np.ndarray]:
    pdf = pd.concat(chunks)
    sort_indices = np.argsort(pdf[sort_column].to_numpy())
    return [pdf[name].to_numpy()[sort_indices] for name in columns]


class AcceptedBarStream(StreamJob):
    """Append each accepted bar's close to a table, with its MACD if ``macd_spans`` is set, and count rejected bars."""

    def __init__(
        self,
        spark: SparkSession,
        landing_path: str,
        output: str,
        macd_spans: tuple[int, int, int] | None = None,
    ):
        super().__init__(spark, output)
        self._landing = landing_path
        self._spans = macd_spans
        self._values = ("close_price", *(MACD_COLUMNS if macd_spans else ()))
        self._path = f"{output}/bars"
        self._schema = f"asset string, day int, {', '.join(f'{name} double' for name in self._values)}, refused bigint"

    def _writer(self) -> DataStreamWriter:
        spans, value_cols = self._spans, self._values

        def process_bars(
            key: tuple[str], chunks: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            last_day, last_row = state.get if state.exists else (_NO_DATE_SENTINEL, [])
            days, closes, occurrence_counts = _extract_sorted_columns(
                chunks, "seq", "day", "close", "copies"
            )
            is_accepted = days > np.maximum.accumulate(np.append(last_day, days[:-1]))
            days, closes = days[is_accepted], closes[is_accepted]
            macd_values = (
                _compute_incremental_macd(closes, spans, list(last_row))
                if spans
                else []
            )
            if len(days):
                state.update(
                    (int(days[-1]), [float(column[-1]) for column in macd_values])
                )
            # Emit the rejected count in a trailing sentinel row, so it is committed atomically with the bars.
            values = {
                name: np.append(column, np.nan)
                for name, column in zip(value_cols, [closes, *macd_values])
            }
            rejected_counts = np.append(
                np.zeros(len(days), np.int64), occurrence_counts.sum() - len(days)
            )
            yield pd.DataFrame(
                {
                    "asset": key[0],
                    "day": np.append(days, _NO_DATE_SENTINEL),
                    **values,
                    "refused": rejected_counts,
                }
            )

        close_expr = finite_or_null("close_price")
        day_expr = f"IF({is_weekday('trade_date')} AND {close_expr} IS NOT NULL, unix_date(trade_date), {_NO_DATE_SENTINEL})"
        bars_df = self._landed(self._landing, "price_bars")
        closes_df = bars_df.selectExpr(
            "asset",
            f"{day_expr} AS day",
            "seq",
            f"{close_expr} AS close",
            "1L AS copies",
        )
        # Deduplicate before and after the shuffle, so the state function receives only a few rows per asset and date.
        partitioned_df = closes_df.mapInArrow(
            _deduplicate_partition, closes_df.schema
        ).repartition("asset", "day")
        deduplicated_df = partitioned_df.mapInArrow(
            _deduplicate_partition, closes_df.schema
        )
        result_df = deduplicated_df.groupBy("asset").applyInPandasWithState(
            process_bars,
            self._schema,
            "last_day int, last_row array<double>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return result_df.writeStream.format("parquet").option("path", self._path)

    def _accepted(self, df: DataFrame) -> DataFrame:
        bars_df = df.where(f"day > {_NO_DATE_SENTINEL}")
        return bars_df.selectExpr(
            "asset", "date_from_unix_date(day) AS trade_date", *self._values
        )

    def bars(self) -> DataFrame:
        """Return the bars accepted so far."""
        return self._accepted(self.spark.read.schema(self._schema).parquet(self._path))

    def bar_stream(self) -> DataFrame:
        """Return the accepted bars as a streaming DataFrame for downstream jobs."""
        return self._accepted(self._reader(self._schema).parquet(self._path))

    def refused(self) -> DataFrame:
        """Return the number of rejected bars per asset."""
        return aggregate_by(
            self.spark.read.schema(self._schema).parquet(self._path),
            ["asset"],
            bar_count="sum(refused)",
        )


def _compute_incremental_zscores(
    spreads: np.ndarray, previous_spreads: list[float]
) -> np.ndarray:
    """Compute rolling z-scores for new spreads, returning 0 where the window is incomplete or has zero variance."""
    padding = np.full(ZSCORE_ROWS - len(previous_spreads), np.nan)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.concatenate([padding, previous_spreads, spreads]), ZSCORE_ROWS
    )[1:]
    differences = spreads[:, None] - windows
    return np.nan_to_num(
        differences.mean(axis=1) / (differences.std(axis=1, ddof=1) + EPSILON)
    )


def _compute_incremental_positions(
    zscores: np.ndarray, position: int, thresholds: Thresholds
) -> list[int]:
    positions = []
    for zscore in zscores.tolist():
        if abs(zscore) < thresholds.exit_z:
            position = 0
        elif abs(zscore) > thresholds.entry_z:
            position = position or (1 if zscore < 0 else -1)
        positions.append(position)
    return positions


class PairPositionStream(StreamJob):
    """Append each pair's spread, z-score and position as soon as both legs have a bar for a date.

    Reads the output of ``upstream_job``, which must be started first, because a query supports only one arbitrary
    stateful operator. ``hedges_df`` lists distinct pairs with their fixed ``hedge_ratio``. Each pair's state holds its
    recent spreads, its current position, and the buffered closes of the leg that is ahead.
    """

    _SCHEMA = "asset_a string, asset_b string, day int, spread double, zscore double, pair_position int"
    _STATE = "days array<int>, closes array<double>, is_leg_a array<boolean>, spreads array<double>, position int"

    def __init__(
        self,
        upstream_job: AcceptedBarStream,
        hedges_df: DataFrame,
        output: str,
        thresholds: Thresholds = Thresholds(),
    ):
        super().__init__(upstream_job.spark, output)
        self._accepted = upstream_job
        self._hedges = materialize(
            hedges_df.select(*PAIR_COLUMNS, "hedge_ratio").where(
                "hedge_ratio IS NOT NULL"
            ),
            "hedges",
        )
        self._thresholds = thresholds
        self._path = f"{output}/positions"

    def _writer(self) -> DataStreamWriter:
        thresholds = self._thresholds

        def process_pair(
            pair: tuple[str, str], chunks: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            *buffered, previous_spreads, position = (
                state.get if state.exists else ([], [], [], [], 0)
            )
            *incoming, hedge_ratios = _extract_sorted_columns(
                chunks, "day", "day", "close_price", "is_leg_a", "hedge_ratio"
            )
            days, closes, is_leg_a = (
                np.append(np.array(old, new.dtype), new)
                for old, new in zip(buffered, incoming)
            )
            common_days, indices_a, indices_b = np.intersect1d(
                days[is_leg_a], days[~is_leg_a], assume_unique=True, return_indices=True
            )
            spreads = (
                closes[is_leg_a][indices_a]
                - hedge_ratios[0] * closes[~is_leg_a][indices_b]
            )
            zscores = _compute_incremental_zscores(spreads, previous_spreads)
            positions = _compute_incremental_positions(zscores, position, thresholds)

            is_pending = days > min(
                days[is_leg_a].max(initial=_NO_DATE_SENTINEL),
                days[~is_leg_a].max(initial=_NO_DATE_SENTINEL),
            )
            recent_spreads = [*previous_spreads, *spreads.tolist()][1 - ZSCORE_ROWS :]
            state.update(
                (
                    *(
                        column[is_pending].tolist()
                        for column in (days, closes, is_leg_a)
                    ),
                    recent_spreads,
                    [position, *positions][-1],
                )
            )
            if len(common_days):
                values = {
                    "day": common_days,
                    "spread": spreads,
                    "zscore": zscores,
                    "pair_position": positions,
                }
                yield pd.DataFrame({**dict(zip(PAIR_COLUMNS, pair)), **values})

        bars_df = self._accepted.bar_stream().selectExpr(
            "asset", "unix_date(trade_date) AS day", "close_price"
        )
        grouped_by_pair = join_bars_to_pairs(bars_df, self._hedges).groupBy(
            *PAIR_COLUMNS
        )
        positions_df = grouped_by_pair.applyInPandasWithState(
            process_pair,
            self._SCHEMA,
            self._STATE,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return positions_df.writeStream.format("parquet").option("path", self._path)

    def positions(self) -> DataFrame:
        """Return the spreads, z-scores and positions written so far for all pairs."""
        positions_df = self.spark.read.schema(self._SCHEMA).parquet(self._path)
        return positions_df.selectExpr(
            *PAIR_COLUMNS,
            "date_from_unix_date(day) AS trade_date",
            "spread",
            "zscore",
            "pair_position",
        )
