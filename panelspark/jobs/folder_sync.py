"""Incrementally sync a feature store with a folder of CSV exports, reading only the files that changed.

The previous sync's file listing is stored as a table and joined with the current listing to detect changes. Each file
holds one asset's full history, so adding, rewriting or removing it affects only that asset's factors and the daily
moments of the changed dates.
"""

import datetime
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.frames import create_empty_df, aggregate_by, with_columns
from panelspark.functions.scalars import is_in_dates
from panelspark.jobs.incremental import FEATURE_DECIMALS, FactorTables, changed_rows
from panelspark.operators import features
from panelspark.operators.calendar import trading_dates
from panelspark.operators.cleaning import clean_bars
from panelspark.operators.features import FeatureConfig
from panelspark.sources.listing import FILE_SCHEMA, Listing
from panelspark.sources.price_files import (
    ASSET_FROM_FILE_PATH,
    list_price_files,
    load_price_files,
)
from panelspark.sources.scratch import materialize, scratch_scope
from panelspark.sources.stores import Journal, Store

log = logging.getLogger(__name__)

# Maximum number of assets in an IN filter. Predicate pushdown lets the scan skip other assets' row groups and pages.
MAX_NAMED_ASSETS = 1000


class FileChanges(NamedTuple):
    """Counts of the added, rewritten and removed files detected by a sync."""

    added: int = 0
    rewritten: int = 0
    removed: int = 0


class FolderFeatureStore(FactorTables):
    """The feature matrix of a price folder as of the last :meth:`sync`.

    ``files`` tracks the source files, including the ``missing_columns`` of any rejected file.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: FeatureConfig = FeatureConfig()
    ):
        super().__init__(spark, folder, config)
        self.files = Store(spark, f"{folder}/files", ["file_path"])
        self._newly_rejected = Store(spark, f"{folder}/newly_rejected", ["file_path"])
        self._journal = Journal(spark, f"{folder}/journal")
        self._spark = spark

    @scratch_scope()
    def sync(self, price_folder: str, strict: bool = False) -> FileChanges:
        """Update the store to match a full rebuild from the folder, rewriting only the months with changed rows.

        Files are compared by name, size and modification time. An asset is deleted if its file was removed or is now
        rejected; with ``strict``, a newly rejected file fails the sync before any row changes. The first sync, or one
        with different feature settings, treats all files as added. An interrupted sync is completed by the next one,
        even if files have changed again.
        """
        listing = list_price_files(self._spark, price_folder)
        settings = repr(self._config)
        needs_rebuild = self._journal.read().get("settings") != settings
        previous_files = (
            create_empty_df(self._spark, FILE_SCHEMA)
            if needs_rebuild
            else self.files.read()
        )
        changed_files = materialize(
            listing.changes_since(previous_files), "touched-files"
        )
        counts = FileChanges(
            **dict(aggregate_by(changed_files, ["change"], files="count(*)").collect())
        )
        log.info("Since the last sync of %s: %s.", price_folder, counts)
        if not needs_rebuild and not any(counts):
            return counts

        files_to_load = Listing(
            listing.uri, changed_files.where("change != 'removed'").drop("change")
        )
        panel = clean_bars(
            load_price_files(files_to_load, self._newly_rejected.path, strict), "row_no"
        )
        factors_df = features.with_time_series_features(panel, self._config)
        entries = changed_files.join(self._newly_rejected.read(), "file_path", "left")
        if needs_rebuild:
            self._rebuild(entries, factors_df)
        else:
            self._update(entries, factors_df)
        self._journal.record(settings=settings, stale_dates=[])
        return counts

    def _rebuild(self, entries: DataFrame, factors_df: DataFrame) -> None:
        self._journal.record(settings=None)
        self.factors.replace(factors_df)
        self.moments.replace(features.daily_moments(self.factors.read()))
        self.files.replace(entries.drop("change"))

    def _update(self, entries: DataFrame, factors_df: DataFrame) -> None:
        existing_df = self._stored_rows(entries.where("change != 'added'"))
        changes_df = materialize(
            changed_rows(existing_df, factors_df, FEATURE_DECIMALS), "factor-changes"
        )
        pending_dates = map(
            datetime.date.fromordinal, self._journal.read()["stale_dates"]
        )
        stale_dates = sorted({*pending_dates, *trading_dates(changes_df)})

        # Record pending work before changing any rows, so an interrupted sync can recover.
        # A NULL length never matches a later listing, which forces the file to be reprocessed.
        self.files.upsert(with_columns(entries, length="bigint(NULL)").drop("change"))
        self._journal.record(stale_dates=[day.toordinal() for day in stale_dates])
        self.factors.upsert(changes_df, "is_deleted")
        if stale_dates:
            unchanged_df = self.moments.read().where(
                f"NOT {is_in_dates('trade_date', stale_dates)}"
            )
            self.moments.replace(
                unchanged_df.unionByName(
                    features.daily_moments(self.factors.read_dates(stale_dates))
                )
            )
        self.files.upsert(
            with_columns(entries, is_removed="change = 'removed'").drop("change"),
            "is_removed",
        )

    def _stored_rows(self, files: DataFrame) -> DataFrame:
        assets_df = files.selectExpr(f"{ASSET_FROM_FILE_PATH} AS asset")
        names = [name for (name,) in assets_df.take(MAX_NAMED_ASSETS + 1)]
        if len(names) > MAX_NAMED_ASSETS:
            return self.factors.read().join(assets_df, "asset", "left_semi")
        return (
            self.factors.read().where(F.col("asset").isin(names))
            if names
            else self.factors.read_dates([])
        )
