"""Queries that load, clean and profile prices."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import OHLCV_COLUMNS, KEY_COLUMNS
from panelspark.functions.frames import top_n_rows
from panelspark.jobs.research import load_clean_prices
from panelspark.operators import cleaning, profiling
from panelspark.operators.export import close_matrix
from panelspark.sources.price_files import (
    audit_price_files,
    load_price_folder,
    unpack_files,
)
from panelspark.sources.scratch import materialize, scratch_path
from panelspark.sources.stores import Store
from panelspark.sources.tables import read_table


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def unpacked_price_folder(spark: SparkSession, data_dir: str) -> str:
    """Extract the files in the ``price_files`` table to a scratch folder and return its path."""
    folder = scratch_path(spark, "price-files")
    unpack_files(read_table(spark, data_dir, "price_files"), folder)
    return folder


def price_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records from the accepted CSV files into typed columns, and report the rejected files."""
    return load_price_folder(
        spark,
        unpacked_price_folder(spark, data_dir),
        scratch_path(spark, "rejected-files"),
    )


def prepare_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean panel from the CSV folder."""
    return load_clean_prices(
        spark,
        unpacked_price_folder(spark, data_dir),
        scratch_path(spark, "rejected-files"),
    )


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files are accepted, what the rejected files are missing, and how many records are malformed."""
    return audit_price_files(read_table(spark, data_dir, "price_files"))


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row data quality summary of the raw bars."""
    return profiling.assess_quality(_bars(spark, data_dir))


def dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars by asset and date, keeping the first and counting its duplicates and revisions."""
    return cleaning.deduplicate_bars_with_revisions(_bars(spark, data_dir))


def mad_outlier_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated bars with outlier prices set to null, based on the median absolute deviation (MAD)."""
    return cleaning.mask_outliers(
        cleaning.first_bars(_bars(spark, data_dir)).drop("seq")
    )


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean panel, with one complete bar per asset and weekday."""
    return cleaning.clean_bars(_bars(spark, data_dir), stored=True)


def clean_panel_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean panel, replacing outlier prices with interpolated values."""
    return cleaning.clean_bars(
        _bars(spark, data_dir), outlier_z=cleaning.DEFAULT_OUTLIER_Z
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data cleaning drops and imputes for each asset."""
    return profiling.cleaning_impact(_bars(spark, data_dir))


def asset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and row count of each asset in the clean panel."""
    return profiling.coverage(clean_panel(spark, data_dir))


def panel_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the clean panel, ordered by asset and date."""
    return top_n_rows(clean_panel(spark, data_dir), 5, KEY_COLUMNS, "row_no").select(
        "row_no", *KEY_COLUMNS, *OHLCV_COLUMNS
    )


def sample_asset_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean close prices of the first four assets, for plotting."""
    return profiling.first_assets(
        clean_panel(spark, data_dir).select(*KEY_COLUMNS, "close_price"), 4
    )


def wide_close(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Collect all assets' clean closes into one array per date, and write the position-to-asset mapping to ``output``."""
    matrix = close_matrix(
        materialize(
            clean_panel(spark, data_dir).select(*KEY_COLUMNS, "close_price"), "closes"
        )
    )
    Store(spark, output or scratch_path(spark, "matrix-assets"), ["position"]).replace(
        matrix.assets
    )
    return matrix.rows()
