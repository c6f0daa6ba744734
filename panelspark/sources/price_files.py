"""Read a folder of per-asset CSV exports into one typed raw panel.

Spark's CSV reader maps columns by position and applies one schema to a whole scan, so it silently swaps the columns of
a reordered export. This module reads files as text and resolves columns by name from each file's own header.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.frames import aggregate_by, with_columns
from panelspark.functions.scalars import finite_or_null, text
from panelspark.functions.series import SeriesWindow
from panelspark.sources.filesystem import Folder, get_arrow_filesystem
from panelspark.sources.listing import Listing, list_folder
from panelspark.sources.scratch import materialize
from panelspark.sources.stores import Store

log = logging.getLogger(__name__)

# Maps each required CSV header name to its column name in the panel.
REQUIRED_COLUMNS = {
    "Date": "trade_date",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
}
REJECTED_SCHEMA = "file_path string, missing_columns string"
MAX_WHOLE_FILE_BYTES = 16 * 2**20

FILE_GLOB = "Asset_*.csv"
_FILE_NAME_PATTERN = r"Asset_[^/]*\.csv"
IS_PRICE_FILE = "file_path RLIKE " + text(rf"\A{_FILE_NAME_PATTERN}\z")
ASSET_FROM_FILE_PATH = "left(file_path, length(file_path) - length('.csv'))"
_FIRST_LINE_PATTERN = r"\A(?:[ \t\r]*+\n)*+([^\n]*+)"
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"?[^,]*+|[^,]*+),'
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_MAX_FILES_IN_MESSAGE = 20


class RejectedFilesError(ValueError):
    """Raised when a strict load finds files with missing required columns."""


@dataclass(frozen=True)
class PriceLoad:
    """The records parsed from accepted files, and the rejected files with their missing columns."""

    bars: DataFrame
    rejected: DataFrame

    def __add__(self, other: "PriceLoad") -> "PriceLoad":
        return PriceLoad(
            self.bars.unionByName(other.bars), self.rejected.unionByName(other.rejected)
        )


def _strip_byte_order_marks(files: DataFrame) -> DataFrame:
    content = f"IF(startswith(file_text, '{_BYTE_ORDER_MARK}'), substr(file_text, 2), file_text)"
    return files.selectExpr("file_path", f"{content} AS text")


def _is_non_blank(line: str) -> str:
    return rf"btrim({line}, ' \t\r') != ''"


def _split_fields_expr(line: str) -> str:
    """Build SQL that splits a CSV line into fields, keeping quotes. Most lines are unquoted and use a cheaper split."""
    record = rf"trim(TRAILING '\r' FROM {line})"
    quote_aware_split = f"regexp_extract_all({record} || ',', {text(_FIELD_PATTERN)})"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({record}, ','))"""


def _with_column_positions(headers: DataFrame) -> DataFrame:
    """Add the 1-based position of each required column in the ``header`` line, or 0 if the column is missing."""
    unquoted = """regexp_replace(name, '^"(.*)"$', '$1')"""
    names_df = with_columns(
        headers, names=f"transform({_split_fields_expr('header')}, name -> {unquoted})"
    )
    positions = (
        f"int(coalesce(array_position(names, '{name}'), 0))"
        for name in REQUIRED_COLUMNS
    )
    return with_columns(names_df, positions=f"array({', '.join(positions)})")


def _missing_columns_expr() -> str:
    missing_exprs = (
        f"IF(positions[{index}] = 0, '{name}', NULL)"
        for index, name in enumerate(REQUIRED_COLUMNS)
    )
    return f"nullif(concat_ws(',', {', '.join(missing_exprs)}), '')"


def _typed_field_expr(index: int, pattern: str, dtype: str) -> str:
    """Build SQL that casts a field only if it matches ``pattern``. A plain cast would accept ``1d`` or ``2024-1``."""
    field_regex = text(rf'\A("?) *({pattern}) *\1 *\z')
    return f"try_cast(regexp_extract(get(fields, positions[{index}] - 1), {field_regex}, 2) AS {dtype})"


def _with_typed_columns(records: DataFrame) -> DataFrame:
    """Parse each ``line`` into the typed panel columns, using the column ``positions`` of its file."""
    date_column, *numeric_columns = REQUIRED_COLUMNS.values()
    casts = {
        name: _typed_field_expr(index, _NUMBER_PATTERN, "double")
        for index, name in enumerate(numeric_columns, 1)
    }
    fields_df = with_columns(records, fields=_split_fields_expr("line"))
    typed_df = with_columns(
        fields_df, **{date_column: _typed_field_expr(0, _DATE_PATTERN, "date")}, **casts
    )
    return with_columns(
        typed_df, **{name: finite_or_null(name) for name in numeric_columns}
    )


def _records_to_bars(records: DataFrame) -> DataFrame:
    return _with_typed_columns(records).selectExpr(
        f"{ASSET_FROM_FILE_PATH} AS asset",
        "bigint(row_no) AS row_no",
        *REQUIRED_COLUMNS.values(),
    )


def _rejected(headers: DataFrame) -> DataFrame:
    rejected_df = headers.where("array_contains(positions, 0)")
    return rejected_df.selectExpr(
        "file_path", f"{_missing_columns_expr()} AS missing_columns"
    )


def _non_blank_lines_expr(content: str) -> str:
    return rf"filter(split({content}, '\n'), line -> {_is_non_blank('line')})"


def _with_headers(files: DataFrame) -> DataFrame:
    """Return each file's non-blank ``lines`` and column positions. Extracting only the header avoids the line split."""
    header = f"regexp_extract(text, {text(_FIRST_LINE_PATTERN)}, 1) AS header"
    return _with_column_positions(
        files.selectExpr(
            "file_path", header, f"{_non_blank_lines_expr('text')} AS lines"
        )
    )


def _data_lines_expr(condition: str = "true") -> str:
    return f"IF({condition} AND NOT array_contains(positions, 0), slice(lines, 2, size(lines)), NULL)"


def _whole_file_records(headers: DataFrame) -> DataFrame:
    records = headers.selectExpr(
        "file_path", "positions", f"posexplode({_data_lines_expr()}) AS (index, line)"
    )
    return with_columns(records, row_no="index + 1")


def parse_price_files(files: DataFrame) -> PriceLoad:
    """Parse whole files, given as ``file_path`` (relative to their folder) and ``file_text``, without a shuffle.

    Only top-level ``Asset_*.csv`` files are parsed. Malformed dates and numbers become NULL, duplicate records are
    kept, and ``row_no`` numbers each file's records from 1.
    """
    headers = _with_headers(_strip_byte_order_marks(files.where(IS_PRICE_FILE)))
    return PriceLoad(_records_to_bars(_whole_file_records(headers)), _rejected(headers))


def audit_price_files(files: DataFrame) -> DataFrame:
    """Report each file's status (ignored, rejected or accepted), missing columns, and total and malformed records."""
    headers = _with_headers(_strip_byte_order_marks(files))
    headers = with_columns(
        headers, is_price_file=IS_PRICE_FILE, missing=_missing_columns_expr()
    )
    lines = headers.selectExpr(
        "*", f"posexplode_outer({_data_lines_expr('is_price_file')}) AS (index, line)"
    )
    # Parsing is the expensive step, so repartition the lines first to keep one huge file from causing task skew.
    records = _with_typed_columns(lines.repartition("file_path", "index"))
    date_column, *numeric_columns = REQUIRED_COLUMNS.values()
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in numeric_columns)
    counts = {
        "record_count": "count(line)",
        "undated_count": f"count(line) FILTER (WHERE {date_column} IS NULL)",
        "incomplete_count": f"count(line) FILTER (WHERE {is_incomplete})",
    }
    return aggregate_by(
        records, ["file_path", "is_price_file", "missing"], **counts
    ).selectExpr(
        "file_path",
        "IF(is_price_file, IF(missing IS NULL, 'accepted', 'rejected'), 'ignored') AS file_status",
        "IF(is_price_file, missing, NULL) AS missing_columns",
        *(
            f"IF(is_price_file AND missing IS NULL, {name}, NULL) AS {name}"
            for name in counts
        ),
    )


def list_price_files(spark: SparkSession, folder: str) -> Listing:
    """List the top-level ``Asset_*.csv`` files in a folder, including empty ones."""
    return list_folder(spark, folder, _FILE_NAME_PATTERN)


def rejected_files(listing: Listing) -> DataFrame:
    """Return the listed files with missing required columns, including empty files. Only headers are read."""
    return _rejected(
        _with_column_positions(
            listing.first_lines().withColumnRenamed("text", "header")
        )
    )


def _split_file_records(listing: Listing, splits: DataFrame) -> DataFrame:
    """Read splits in two passes: count each split's lines, then use the offsets to number lines without a shuffle."""
    counts_df = with_columns(
        listing.read_splits(splits), lines=_non_blank_lines_expr("text")
    )
    counts_df = counts_df.selectExpr(
        *splits.columns, "size(lines) AS line_count", "get(lines, 0) AS first_line"
    )
    file_window = SeriesWindow(("file_path",), "split_start")
    offsets_df = with_columns(
        counts_df,
        lines_before=f"{file_window.running('sum(line_count)')} - line_count",
        header=file_window.running("first(first_line, true)"),
    )
    accepted = _with_column_positions(offsets_df).where(
        "NOT array_contains(positions, 0)"
    )
    accepted = materialize(
        accepted.select(*splits.columns, "lines_before", "positions"), "price-splits"
    )
    lines = listing.read_splits(accepted).selectExpr(
        "*", f"posexplode({_non_blank_lines_expr('text')}) AS (index, line)"
    )
    return with_columns(lines, row_no="lines_before + index").where("row_no > 0")


def read_price_files(
    listing: Listing, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> PriceLoad:
    """Parse the listed files by the rules of :func:`parse_price_files`, splitting large ones across tasks."""
    splits = listing.splits(max_whole_file_bytes)
    is_small_file = f"length <= {max_whole_file_bytes}"
    bars = _records_to_bars(
        _whole_file_records(
            _with_headers(listing.read_splits(splits.where(is_small_file)))
        )
    )
    if listing.totals.longest > max_whole_file_bytes:
        bars = bars.union(
            _records_to_bars(
                _split_file_records(listing, splits.where(f"NOT {is_small_file}"))
            )
        )
    return PriceLoad(bars, rejected_files(listing))


def read_price_folder(
    spark: SparkSession, folder: str, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> PriceLoad:
    """List a folder and read its price files."""
    return read_price_files(list_price_files(spark, folder), max_whole_file_bytes)


def describe_rejected(rejected: DataFrame, report_path: str) -> str | None:
    """Return a message listing the first rejected files and the full report's path, or None if there are none."""
    examples = rejected.orderBy("file_path").take(_MAX_FILES_IN_MESSAGE)
    details = "; ".join(
        f"{file.file_path} lacks {file.missing_columns}" for file in examples
    )
    return (
        f"Rejected price files: {details}. The full list is at {report_path}."
        if examples
        else None
    )


def load_price_files(
    listing: Listing, report_path: str, strict: bool = False
) -> DataFrame:
    """Load the listed files as a raw panel. Write rejected files to a store at ``report_path`` and log the first few.

    With ``strict``, any rejected file raises :class:`RejectedFilesError`.
    """
    result = read_price_files(listing)
    report = Store(listing.files.sparkSession, report_path, key=["file_path"])
    report.replace(result.rejected)
    if message := describe_rejected(report.read(), report_path):
        if strict:
            raise RejectedFilesError(message)
        log.warning(message)
    return result.bars


def load_price_folder(
    spark: SparkSession, folder: str, report_path: str, strict: bool = False
) -> DataFrame:
    """List a folder and load it with :func:`load_price_files`. Raise ``FileNotFoundError`` if it does not exist."""
    return load_price_files(list_price_files(spark, folder), report_path, strict)


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each row of ``file_path`` and ``file_text`` to its own file, directly from the executors.

    Each file is written atomically, so task retries are safe. Paths that would escape the folder are skipped.
    """
    target = Folder(files.sparkSession, folder)
    target.create()
    uri = target.uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = get_arrow_filesystem(uri)
        for batch in batches:
            for name, content in zip(
                batch["file_path"].to_pylist(), batch["content"].to_pylist()
            ):
                parent = posixpath.dirname(f"{root}/{name}")
                if parent != root:
                    fs.create_dir(parent)
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content or b"")
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_path"])

    safe_files = files.where(
        "NOT arrays_overlap(split(file_path, '/'), array('', '.', '..'))"
    )
    contents = safe_files.selectExpr("file_path", "binary(file_text) AS content")
    contents.mapInArrow(write_batches, "file_path string").write.format("noop").mode(
        "append"
    ).save()
