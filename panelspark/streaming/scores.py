"""Streaming jobs that smooth alpha signals and join them to price bars."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelspark.columns import KEY_COLUMNS, SIGNAL_COLUMN, SMOOTHED_SIGNAL_COLUMN
from panelspark.functions.frames import aggregate_by, with_columns
from panelspark.functions.scalars import date, finite_or_null
from panelspark.functions.series import BY_ASSET, SeriesWindow
from panelspark.operators.calendar import days_before, trading_dates
from panelspark.operators.signals import latest_signals, with_smoothed_signal
from panelspark.sources.scratch import materialize, scratch_scope
from panelspark.sources.stores import BatchTable, Store
from panelspark.streaming.base import StreamJob

_MICROS_PER_HOUR = 3_600_000_000

# The lookback for rows preceding a signal starts at this many days per window row, then grows exponentially.
_LEAD_DAYS_PER_ROW = 14
_LEAD_SEARCH_GROWTH_FACTOR = 8


class SmoothedSignalStream(StreamJob):
    """Smooth the latest signal per asset and date, recomputing the rows affected by late or corrected signals."""

    _SCHEMA = f"asset string, trade_date date, seq bigint, {SIGNAL_COLUMN} double, {SMOOTHED_SIGNAL_COLUMN} double"

    def __init__(
        self, spark: SparkSession, landing_path: str, output: str, window: int = 5
    ):
        super().__init__(spark, output)
        self._landing = landing_path
        self._window = window
        self._store = Store(spark, f"{output}/signals", dated_by="trade_date")
        self._assets = Store(spark, f"{output}/assets", ["asset"])

    def _writer(self) -> DataStreamWriter:
        return self._landed(self._landing, "alpha_signals").writeStream.foreachBatch(
            self._merge
        )

    def _enrol(self, signals_df: DataFrame) -> DataFrame:
        """Update the assets table and return each batch asset's ``earliest`` new date and previous ``first_date``.

        This runs before the signals are written, so a stored signal never predates its asset's ``first_date``.
        """
        is_first_run = not self._assets.exists()
        known_assets_df = (
            aggregate_by(self.signals(), ["asset"], first_date="min(trade_date)")
            if is_first_run
            else self._assets.read()
        )
        earliest_dates_df = aggregate_by(
            signals_df, ["asset"], earliest="min(trade_date)"
        )
        batch_assets_df = materialize(
            earliest_dates_df.join(known_assets_df, "asset", "left"), "scored-assets"
        )
        updates_df = batch_assets_df.where(
            "first_date IS NULL OR earliest < first_date"
        ).select("asset", "earliest")
        if is_first_run or not updates_df.isEmpty():
            self._assets.replace(
                aggregate_by(
                    known_assets_df.union(updates_df),
                    ["asset"],
                    first_date="min(first_date)",
                )
            )
        return batch_assets_df

    def _stored_around(self, batch_assets_df: DataFrame) -> DataFrame:
        """Read each batch asset's stored rows from its earliest new signal onward, plus up to ``window - 1`` prior rows.

        Older monthly partitions are scanned only while an asset with earlier history has too few prior rows, so a new
        asset never triggers a scan.
        """
        earliest_date = (
            aggregate_by(
                batch_assets_df, [], day="coalesce(min(earliest), current_date())"
            )
            .first()
            .day
        )
        since = days_before(
            earliest_date, lookback_days := _LEAD_DAYS_PER_ROW * self._window
        )
        stored_df = self._store.read(self._SCHEMA, since=since).join(
            batch_assets_df, "asset"
        )
        while True:
            lookback_counts_df = aggregate_by(
                stored_df.where("trade_date < earliest"), ["asset"], rows="count(*)"
            )
            complete_assets_df = lookback_counts_df.where(f"rows >= {self._window - 1}")
            incomplete_assets_df = batch_assets_df.where(
                f"first_date < {date(since)}"
            ).join(complete_assets_df, "asset", "left_anti")
            if self._window == 1 or incomplete_assets_df.isEmpty():
                break
            until, since = days_before(since, 1), days_before(
                earliest_date,
                lookback_days := lookback_days * _LEAD_SEARCH_GROWTH_FACTOR,
            )
            older_df = self._store.read(self._SCHEMA, since=since, until=until)
            stored_df = stored_df.union(
                older_df.join(
                    materialize(incomplete_assets_df, "short-assets"), "asset"
                )
            )
        date_desc_window = SeriesWindow(("asset",), "trade_date DESC")
        lookback_df = with_columns(
            stored_df.where("trade_date < earliest"), age=date_desc_window.row_number()
        )
        return stored_df.where("trade_date >= earliest").union(
            lookback_df.where(f"age < {self._window}").drop("age")
        )

    @scratch_scope()
    def _merge(self, signals_df: DataFrame, batch_id: int) -> None:
        """Write all rows whose window contains a new or updated signal in one upsert. A replayed batch changes none."""
        stored_df = self._stored_around(self._enrol(signals_df)).selectExpr(
            *KEY_COLUMNS, "seq", SIGNAL_COLUMN, "seq AS stored_seq"
        )
        candidates_df = stored_df.unionByName(
            latest_signals(signals_df), allowMissingColumns=True
        )
        latest_df = aggregate_by(
            candidates_df.repartition("asset"),
            KEY_COLUMNS,
            seq="max(seq)",
            **{SIGNAL_COLUMN: f"max_by({SIGNAL_COLUMN}, seq)"},
            is_news="NOT max(seq) <=> max(stored_seq)",
        )
        flagged_df = with_columns(
            latest_df, is_touched=BY_ASSET.trailing("max(is_news)", self._window)
        )
        recomputed_df = with_smoothed_signal(flagged_df, self._window).where(
            "is_touched"
        )
        self._store.upsert(recomputed_df.drop("is_news", "is_touched"))

    def signals(self) -> DataFrame:
        """Return the raw and smoothed signals written so far."""
        return self._store.read(self._SCHEMA).drop("seq")


class SignalBarJoinStream(StreamJob):
    """Join each distinct signal to the first bar for its asset and date, regardless of which arrives first.

    Both feeds must arrive in ``seq`` order. A signal and bar match only if received within ``max_hours`` of each other.
    """

    _EVENT_SCHEMA = (
        "asset string, trade_date date, seq bigint, value double, received bigint"
    )
    _MATCH_SCHEMA = "signal_seq bigint, asset string, trade_date date, alpha_signal double, bar_seq bigint, close_price double"

    def __init__(
        self,
        spark: SparkSession,
        signal_landing_path: str,
        bar_landing_path: str,
        output: str,
        max_hours: int = 168,
    ):
        super().__init__(spark, output)
        self._landings = {
            "alpha_signals": signal_landing_path,
            "price_bars": bar_landing_path,
        }
        self._max_hours = max_hours
        self._signals = Store(
            spark, f"{output}/signals", (*KEY_COLUMNS, "seq"), dated_by="trade_date"
        )
        self._bars = Store(spark, f"{output}/first_bars", dated_by="trade_date")
        self._matches = BatchTable(
            spark, f"{output}/matches", self._MATCH_SCHEMA, rebalance=False
        )

    def _events(self, table: str, value_col: str) -> DataFrame:
        source_df = self._landed(self._landings[table], table).dropna(
            subset=list(KEY_COLUMNS)
        )
        return source_df.selectExpr(
            *KEY_COLUMNS,
            "seq",
            f"{finite_or_null(value_col)} AS value",
            "unix_micros(received_at) AS received",
            f"'{table}' AS feed",
        )

    def _writer(self) -> DataStreamWriter:
        events_df = self._events("alpha_signals", SIGNAL_COLUMN).union(
            self._events("price_bars", "close_price")
        )
        return events_df.writeStream.foreachBatch(self._match)

    def _with_first_bars(self, events_df: DataFrame) -> DataFrame:
        """Return new events and the stored signals affected by new bars, each matched against its key's first bar.

        The batch is deduplicated first. A single range shuffle by date is then reused to detect new events, match
        signals to bars, and write the monthly partitions.
        """
        dates = trading_dates(events_df)
        signals_df = events_df.where("feed = 'alpha_signals'").drop("feed").distinct()
        first_value_aggs = {
            name: f"min_by({name}, seq)" for name in ("value", "received")
        }
        bars_df = aggregate_by(
            events_df.where("feed = 'price_bars'"),
            KEY_COLUMNS,
            seq="min(seq)",
            **first_value_aggs,
        )
        tagged_dfs = (
            with_columns(
                df, is_bar=str(store is self._bars), is_new=str(df is incoming_df)
            )
            for store, incoming_df in (
                (self._signals, signals_df),
                (self._bars, bars_df),
            )
            for df in (incoming_df, store.read_dates(dates, self._EVENT_SCHEMA))
        )
        combined_df = functools.reduce(
            DataFrame.unionByName, tagged_dfs
        ).repartitionByRange("trade_date", "asset")
        # Sort bars before signals, and stored events before their incoming duplicates.
        signal_seq = "IF(is_bar, NULL, seq)"
        key_window = SeriesWindow(
            ("trade_date", "asset"), f"is_bar DESC, {signal_seq}, is_new"
        )
        last_stored_seq = key_window.previous_known("IF(is_new OR is_bar, NULL, seq)")
        is_duplicate = f"IF(is_bar, {key_window.lag('is_bar')} IS NOT NULL, is_new AND coalesce(seq = {last_stored_seq}, false))"
        bar_cols = ("seq", "value", "received", "is_new")
        first_bar_exprs = {
            f"bar_{name}": key_window.running(f"first(IF(is_bar, {name}, NULL))")
            for name in bar_cols
        }
        joined_df = with_columns(
            combined_df, is_repeat=is_duplicate, **first_bar_exprs
        ).where("NOT is_repeat AND (is_new OR bar_is_new)")
        is_within_tolerance = (
            f"abs(received - bar_received) <= {self._max_hours * _MICROS_PER_HOUR}"
        )
        flagged_df = with_columns(
            joined_df, is_match=f"NOT is_bar AND {is_within_tolerance}"
        )
        match_exprs = (
            "IF(is_match, bar_seq, NULL) AS bar_seq",
            "IF(is_match, bar_value, NULL) AS close_price",
        )
        return flagged_df.selectExpr(*combined_df.columns, "is_match", *match_exprs)

    @scratch_scope()
    def _match(self, events_df: DataFrame, batch_id: int) -> None:
        """Write the batch's matches before storing its new events, so no matches are lost if the batch is replayed."""
        joined_df = materialize(self._with_first_bars(events_df), "matched-events")
        matches_df = joined_df.where("is_match").withColumnsRenamed(
            {"seq": "signal_seq", "value": SIGNAL_COLUMN}
        )
        self._matches.append(matches_df, batch_id)
        for store, feed_filter in (
            (self._signals, "NOT is_bar"),
            (self._bars, "is_bar"),
        ):
            store.append(
                joined_df.where(f"is_new AND {feed_filter}").select(
                    *KEY_COLUMNS, "seq", "value", "received"
                )
            )

    def matches(self) -> DataFrame:
        """Return the signals matched so far."""
        return self._matches.read()
