"""List a folder of text files once, materialize the listing as a table, and read the listed files on the executors.

Spark's built-in file sources list files on the driver, repeat the listing for every scan, recurse into subfolders and
skip empty files. Here a single task lists the top level of the folder and everything else queries that result, so all
steps of a run see the same set of files.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from io import BufferedReader
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, Row, SparkSession

from panelspark.functions.frames import aggregate_by, with_columns
from panelspark.sources.filesystem import Folder, get_arrow_filesystem
from panelspark.sources.scratch import materialize

FILE_SCHEMA = "file_path string, length bigint, modified bigint"

_FILES_PER_BATCH = 10_000
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()
_BATCH_BYTES = 4 << 20
_TASK_BYTES = 128 << 20

# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 256 << 10


def _read_first_line(file: BufferedReader, _: dict) -> bytes:
    line = file.readline().removeprefix(_BYTE_ORDER_MARK)
    while line and not line.strip(b" \t\r\n"):
        line = file.readline()
    return line.removesuffix(b"\n")


def _read_split_lines(file: BufferedReader, split: dict) -> bytes:
    start = split["split_start"]
    end = split["split_end"]
    if start:
        file.seek(start - 1)
        file.readline(end - start + 1)
    content = file.read(end - file.tell())
    if content and not content.endswith(b"\n"):
        content += file.readline(split["length"] - end)
    return content if start else content.removeprefix(_BYTE_ORDER_MARK)


@dataclass(frozen=True)
class Listing:
    """A materialized listing of ``files`` under ``uri``, with columns ``file_path``, ``length`` and ``modified``."""

    uri: str
    files: DataFrame

    @cached_property
    def totals(self) -> Row:
        """File count (``files``), total size (``bytes``), maximum size (``longest``) and metadata hash (``digest``)."""
        file_hash = "CAST(xxhash64(file_path, length, modified) AS decimal(38, 0))"
        aggregations = {
            "bytes": "sum(length)",
            "longest": "max(length)",
            "digest": f"sum({file_hash})",
        }
        return (
            aggregate_by(self.files, [], files="count(*)", **aggregations)
            .fillna(0)
            .first()
        )

    def signature(self) -> str:
        """Return a fingerprint that changes when a file is added, removed, renamed or modified."""
        return f"{self.totals.files}/{self.totals.digest}"

    def changes_since(self, previous_files: DataFrame) -> DataFrame:
        """Return the files that differ from a previous listing, with a ``change`` of added, rewritten or removed.

        ``length`` and ``modified`` are NULL for removed files.
        """
        previous_df = previous_files.selectExpr(
            "file_path", "struct(length, modified) AS _before"
        )
        change = """CASE WHEN length IS NULL THEN 'removed' WHEN _before IS NULL THEN 'added'
                         WHEN NOT _before <=> struct(length, modified) THEN 'rewritten' END"""
        diff_df = with_columns(
            self.files.join(previous_df, "file_path", "full"), change=change
        )
        return diff_df.where("change IS NOT NULL").drop("_before")

    def where(self, condition: str) -> "Listing":
        return Listing(self.uri, self.files.where(condition))

    def first_lines(self) -> DataFrame:
        """Return each file's first non-blank line as ``text``, or an empty string if there is none."""
        return self._read(self.files.select("file_path"), _read_first_line)

    def splits(self, split_bytes: int) -> DataFrame:
        """Split each file into byte ranges from ``split_start`` to ``split_end``. An empty file gets one split."""
        start_offsets = (
            f"explode(sequence(0L, greatest(length - 1, 0L), {split_bytes}L))"
        )
        splits_df = with_columns(
            self.files.select("file_path", "length"), split_start=start_offsets
        )
        return with_columns(
            splits_df, split_end=f"least(split_start + {split_bytes}L, length)"
        )

    def read_splits(self, splits: DataFrame) -> DataFrame:
        """Add a ``text`` column to the given :meth:`splits` with the lines that start in each split.

        A leading byte-order mark is stripped. Bytes appended to a file after it was listed are not read.
        """
        return self._read(splits, _read_split_lines)

    def _read(
        self, requests: DataFrame, read_fn: Callable[[BufferedReader, dict], bytes]
    ) -> DataFrame:
        uri = self.uri

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = get_arrow_filesystem(uri)
            for batch in batches:
                contents, buffered_bytes = [], 0
                for end, request in enumerate(batch.to_pylist(), 1):
                    with BufferedReader(
                        fs.open_input_file(f"{root}/{request['file_path']}")
                    ) as file:
                        contents.append(read_fn(file, request))
                    buffered_bytes += len(contents[-1])
                    if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                        yield batch[end - len(contents) : end].append_column(
                            "content", pa.array(contents)
                        )
                        contents, buffered_bytes = [], 0

        cores = requests.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            math.ceil(
                (self.totals.bytes + _FILE_OPEN_COST_BYTES * self.totals.files)
                / _TASK_BYTES
            ),
            cores,
        )
        raw_df = requests.repartition(num_tasks).mapInArrow(
            read_batches, f"{requests.schema.toDDL()}, content binary"
        )
        return with_columns(raw_df, text="make_valid_utf8(string(content))").drop(
            "content"
        )


def list_folder(spark: SparkSession, folder: str, name_pattern: str) -> Listing:
    """List the files in a folder whose names fully match a regular expression, without recursing into subfolders."""
    source_dir = Folder(spark, folder)
    if not source_dir.exists():
        raise FileNotFoundError(f"The folder {folder} does not exist.")
    uri = source_dir.uri

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = get_arrow_filesystem(uri)
        entries = fs.get_file_info(FileSelector(root))
        files = (
            file
            for file in entries
            if file.is_file and re.fullmatch(name_pattern, file.base_name)
        )
        for chunk in batched(
            ((file.base_name, file.size, file.mtime_ns or 0) for file in files),
            _FILES_PER_BATCH,
        ):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), ["file_path", "length", "modified"]
            )

    return Listing(
        uri,
        materialize(
            spark.range(0, 1, 1, 1).mapInArrow(list_files, FILE_SCHEMA), "listing"
        ),
    )
