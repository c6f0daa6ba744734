"""Streaming jobs for raw prices: CSV ingestion, bar deduplication and feed quality metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelspark.columns import OHLCV_COLUMNS, KEY_COLUMNS
from panelspark.functions.frames import create_empty_df, aggregate_by, with_columns
from panelspark.functions.scalars import text, utc_date
from panelspark.jobs.incremental import FirstBars
from panelspark.sources import price_files
from panelspark.sources.filesystem import Folder
from panelspark.sources.listing import Listing
from panelspark.sources.price_files import MAX_WHOLE_FILE_BYTES
from panelspark.sources.scratch import materialize, scratch_scope
from panelspark.sources.stores import BatchTable, Store
from panelspark.sources.tables import SCHEMAS
from panelspark.streaming.base import StreamJob

log = logging.getLogger(__name__)

_RAW_PANEL_SCHEMA = "asset string, row_no bigint, trade_date date" + "".join(
    f", {name} double" for name in OHLCV_COLUMNS
)
_WHOLE_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_FILE_SOURCE_OPTIONS = {
    "pathGlobFilter": price_files.FILE_GLOB,
    "maxFileAge": "36500d",
    # Set only to disable partition discovery, which a subdirectory named like ``year=2020`` would trigger.
    "recursiveFileLookup": "true",
    # Hadoop cannot build the checksum path for a local file whose name contains a colon, such as Asset_NYSE:IBM.csv.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_QUALITY_CHECKS = {
    "undated_rows": "trade_date IS NULL",
    "late_rows": "datediff(load_date, trade_date) > 1",
    "incomplete_rows": " OR ".join(
        f"{name} IS NULL OR isnan({name})" for name in OHLCV_COLUMNS
    ),
    "zero_volume_rows": "volume <= 0",
}
_COUNTS_KEY = ["load_date", "asset"]
_COUNTS_SCHEMA = (
    "load_date date, asset string, last_batch bigint, row_count bigint"
    + "".join(f", {name} bigint" for name in _QUALITY_CHECKS)
)


class PriceFileStream(StreamJob):
    """Ingest each CSV price file in full, exactly once, as it arrives in a directory, and report rejected files.

    Files larger than ``max_whole_file_bytes`` are parsed in splits.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output: str,
        max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        super().__init__(spark, output)
        self._max_whole_file_bytes = max_whole_file_bytes
        self._folder = Folder(spark, input_dir).uri
        self._bars = BatchTable(spark, f"{output}/bars", _RAW_PANEL_SCHEMA)
        self._rejected = BatchTable(
            spark, f"{output}/rejected_files", price_files.REJECTED_SCHEMA
        )

    def _writer(self) -> DataStreamWriter:
        files_df = (
            self._reader(_WHOLE_FILE_SCHEMA)
            .format("binaryFile")
            .options(**_FILE_SOURCE_OPTIONS)
            .load(self._folder)
        )
        with_path_df = with_columns(
            files_df, file_path=f"substr(path, length({text(self._folder)}) + 2)"
        )
        metadata_cols = ("file_path", "length", "0L AS modified")
        is_small = f"length <= {self._max_whole_file_bytes}"
        small_files_df = with_path_df.where(is_small).selectExpr(
            *metadata_cols, "make_valid_utf8(string(content)) AS file_text"
        )
        # Select only metadata for large files, so their content is never loaded into memory in full.
        large_files_df = with_path_df.where(f"NOT {is_small}").selectExpr(
            *metadata_cols, "string(NULL) AS file_text"
        )
        return (
            small_files_df.union(large_files_df)
            .where(price_files.IS_PRICE_FILE)
            .writeStream.foreachBatch(self._load)
        )

    @scratch_scope()
    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        parsed = price_files.parse_price_files(files_df.where("file_text IS NOT NULL"))
        if not (
            large_files_df := files_df.where("file_text IS NULL").drop("file_text")
        ).isEmpty():
            listing = Listing(self._folder, materialize(large_files_df, "large-files"))
            parsed += price_files.read_price_files(listing, self._max_whole_file_bytes)
        self._bars.append(parsed.bars, batch_id)
        self._rejected.append(parsed.rejected, batch_id)
        if message := price_files.describe_rejected(
            self._rejected.read(batch_id), self._rejected.path
        ):
            log.warning(message)

    def bars(self) -> DataFrame:
        """Return the raw panel ingested so far."""
        return self._bars.read()

    def rejected(self) -> DataFrame:
        """Return the rejected files and their missing columns. Empty files are detected on each call, not per batch."""
        empty_files_df = price_files.list_price_files(self.spark, self._folder).where(
            "length = 0"
        )
        return self._rejected.read().union(price_files.rejected_files(empty_files_df))


class BarDeduplicationStream(StreamJob):
    """Deduplicate bars by asset and date, keeping the lowest ``seq`` no matter how late a bar or duplicate arrives."""

    def __init__(self, spark: SparkSession, landing_path: str, output: str):
        super().__init__(spark, output)
        self._landing = landing_path
        self._bars = FirstBars(spark, f"{output}/bars", carry=["received_at"])
        self._undated = BatchTable(spark, f"{output}/undated", SCHEMAS["price_bars"])

    def _writer(self) -> DataStreamWriter:
        return self._landed(self._landing, "price_bars").writeStream.foreachBatch(
            self._merge
        )

    def _merge(self, bars_df: DataFrame, batch_id: int) -> None:
        self._undated.append(bars_df.where("trade_date IS NULL"), batch_id)
        self._bars.merge(bars_df)

    def bars(self) -> DataFrame:
        """Return the deduplicated bars written so far."""
        return self._bars.store.read(SCHEMAS["price_bars"]).select(
            *KEY_COLUMNS, "seq", *OHLCV_COLUMNS, "received_at"
        )

    def undated(self) -> DataFrame:
        """Return the rows quarantined for having a null ``trade_date``."""
        return self._undated.read()


class FeedQualityStream(StreamJob):
    """Count the feed's rows, distinct assets and quality check failures per UTC load date.

    Running counts are stored per date and asset, so the distinct asset count is exact. Each row records the last batch
    ID it includes, so a replayed batch is not double-counted.
    """

    def __init__(self, spark: SparkSession, landing_path: str, output: str):
        super().__init__(spark, output)
        self._landing = landing_path
        self._tallies = Store(
            spark, f"{output}/tallies", _COUNTS_KEY, dated_by="load_date"
        )
        self._days = Store(spark, f"{output}/days", ["load_date"])

    def _writer(self) -> DataStreamWriter:
        return self._landed(self._landing, "price_bars").writeStream.foreachBatch(
            self._count
        )

    @staticmethod
    def _per_day(counts_df: DataFrame) -> DataFrame:
        failure_aggs = {name: f"sum({name})" for name in _QUALITY_CHECKS}
        count_aggs = {
            "row_count": "sum(row_count)",
            "asset_count": "count(DISTINCT asset)",
        }
        return aggregate_by(counts_df, ["load_date"], **count_aggs, **failure_aggs)

    @scratch_scope()
    def _count(self, bars_df: DataFrame, batch_id: int) -> None:
        failure_aggs = {
            name: f"count_if({condition})"
            for name, condition in _QUALITY_CHECKS.items()
        }
        with_load_date_df = with_columns(bars_df, load_date=utc_date("received_at"))
        batch_counts_df = aggregate_by(
            with_load_date_df,
            _COUNTS_KEY,
            last_batch=f"{batch_id}L",
            row_count="count(*)",
            **failure_aggs,
        )
        batch_counts_df = materialize(batch_counts_df, "batch-tallies")
        load_dates = [
            row.load_date
            for row in batch_counts_df.select("load_date").distinct().collect()
        ]
        stored_df = self._tallies.read_dates(load_dates, _COUNTS_SCHEMA).join(
            batch_counts_df, _COUNTS_KEY, "left_semi"
        )
        new_counts_df = batch_counts_df.join(
            stored_df.where(f"last_batch >= {batch_id}"), _COUNTS_KEY, "left_anti"
        )
        sum_aggs = {name: f"sum({name})" for name in ("row_count", *_QUALITY_CHECKS)}
        self._tallies.upsert(
            aggregate_by(
                stored_df.unionByName(new_counts_df),
                _COUNTS_KEY,
                last_batch="max(last_batch)",
                **sum_aggs,
            )
        )
        self._days.upsert(self._per_day(self._tallies.read_dates(load_dates)))

    def days(self) -> DataFrame:
        """Return one row of quality metrics per load date."""
        return self._days.read(
            self._per_day(create_empty_df(self.spark, _COUNTS_SCHEMA)).schema
        )
