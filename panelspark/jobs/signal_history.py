"""A bitemporal signal store that supports point-in-time queries.

Storing only the latest scores introduces look-ahead bias: a backtest can trade on corrections and late-arriving rows
that were unavailable at the time. Here each score carries its validity interval, so any past state can be queried.
"""

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import KEY_COLUMNS, SIGNAL_COLUMN
from panelspark.functions.frames import require_columns, with_columns
from panelspark.functions.scalars import date
from panelspark.jobs.incremental import changed_rows
from panelspark.operators.backtest import Backtest, run_backtest
from panelspark.operators.calendar import (
    CLOSING_DELAY,
    arrival_date_expr,
    trading_dates,
)
from panelspark.operators.signals import join_signals
from panelspark.operators.versions import (
    KNOWN_SIGNAL,
    VERSION_KEY,
    is_current_as_of,
    signal_versions,
    with_point_in_time_signal,
)
from panelspark.operators.weights import BacktestConfig
from panelspark.sources.scratch import materialize, scratch_scope
from panelspark.sources.stores import Day, Store


class SignalHistory:
    """The :func:`signal_versions` of all batches, stored as plain Parquet partitioned by month of ``trade_date``.

    Batches may arrive in any order. A score is known from the arrival date of its ``received_at``, where each date's
    cutoff is ``closing_delay`` after midnight UTC.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        closing_delay: datetime.timedelta = CLOSING_DELAY,
    ):
        self.versions = Store(spark, path, VERSION_KEY, dated_by="trade_date")
        self._evening = arrival_date_expr(closing_delay)

    @scratch_scope()
    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of scores in a single commit. The first batch creates the store; replaying one is a no-op.

        A score that was never current cannot become current later, so the merge only needs to read the stored versions
        of the keys in the batch.
        """
        require_columns(
            batch_df,
            (*KEY_COLUMNS, "seq", SIGNAL_COLUMN, "received_at"),
            "delivery of scores",
        )
        incoming_df = signal_versions(with_columns(batch_df, known_from=self._evening))
        if not self.versions.exists():
            self.versions.replace(incoming_df)
            return
        incoming_df = materialize(incoming_df, "delivered-versions")
        existing_df = self.versions.read_dates(trading_dates(incoming_df)).join(
            incoming_df, list(KEY_COLUMNS), "left_semi"
        )
        existing_df = materialize(existing_df, "stored-versions")
        merged_df = signal_versions(existing_df.unionByName(incoming_df))
        self.versions.upsert(
            changed_rows(existing_df, merged_df, key=VERSION_KEY), "is_deleted"
        )

    def as_of(
        self, as_of_date: Day = None, *, since: Day = None, until: Day = None
    ) -> DataFrame:
        """Return the scores known at the cutoff of ``as_of_date`` (default: latest), optionally for a trade date range."""
        is_current = (
            is_current_as_of(date(as_of_date)) if as_of_date else "known_until IS NULL"
        )
        return (
            self.versions.read(since=since, until=until)
            .where(is_current)
            .select(*KEY_COLUMNS, "seq", SIGNAL_COLUMN)
        )

    def backtest(
        self, features_df: DataFrame, sizing: BacktestConfig = BacktestConfig()
    ) -> Backtest:
        """Backtest the same rows with point-in-time (``As_Known``) and latest (``Restated``) scores.

        The difference between the two scenarios measures look-ahead bias.
        """
        columns = {"As_Known": KNOWN_SIGNAL, "Restated": SIGNAL_COLUMN}
        scored_df = join_signals(
            features_df,
            with_point_in_time_signal(self.versions.read()),
            [*columns.values()],
        )
        return run_backtest(
            scored_df,
            {
                name: replace(sizing, signal_column=column)
                for name, column in columns.items()
            },
        )
