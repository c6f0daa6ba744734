"""Write and read Zstandard-compressed WARC 1.1 web archives.

An archive starts with a skippable frame that holds a compression dictionary. Each record is a separate frame, so it can
be fetched by offset, while the dictionary covers the headers and markup shared across records. A page with a duplicate
payload is written as a header-only ``revisit`` record.

An archive folder holds ``*.warc.zst`` files and ``index``, a Parquet table of their records. A file keeps the suffix
``.open`` until the committed index references it, so output from failed or retried tasks is never mistaken for an
archive.
"""

import base64
import datetime
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelspark.functions.frames import (
    broadcast_if_small,
    require_columns,
    aggregate_by,
)
from panelspark.llm.arrays import slice_batches_by_bytes
from panelspark.llm.joins import prefilter_for_join
from panelspark.llm.sampling import hash_sample
from panelspark.operators.joins import skew_aware_join
from panelspark.sources.filesystem import Folder, get_arrow_filesystem
from panelspark.sources.scratch import materialize

# Magic numbers of the skippable dictionary frame and of a regular Zstandard frame.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_FRAME_HEADER_FORMAT = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_UNKNOWN_URL = "about:invalid"

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_TRAINING_CHUNK_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive writer settings. The dictionary is trained on a bounded sample of ``training_pieces`` 16 kB chunks.

    A task rolls over to a new file after ``file_bytes``. Payloads under ``min_revisit_bytes`` are never deduplicated,
    as a revisit record would be no smaller.
    """

    min_revisit_bytes: int = 1000
    dictionary_bytes: int = 110 << 10
    training_pieces: int = 1000
    level: int = 3
    file_bytes: int = 1 << 30


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def format_record(
    page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str
) -> bytes:
    """Serialise a response record, or a revisit of page ``refers_to``. Unsafe URL characters are percent-encoded."""
    payload = html.encode()
    digest = hashlib.sha1(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = block.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest.hexdigest()),
        "WARC-Date": date,
        "WARC-Target-URI": _UNKNOWN_URL if url is None else quote(url, _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest.digest()).decode()}",
        "WARC-Page-ID": page_id,
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(refers_to, digest.hexdigest())
        fields["WARC-Refers-To-Page-ID"] = refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse the records of an uncompressed stream, verifying each stored payload against its digest."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, but found {version[:40]!r}."
            )
        fields = _read_header_fields(stream)
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        stream.read(4)
        http_fields = _read_header_fields(block)
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
        payload = block.read() if fields["WARC-Type"] == "response" else None
        if payload is not None and hashlib.sha1(payload).digest() != digest:
            raise ValueError(
                f"The payload of record {fields['WARC-Record-ID']} does not match its digest."
            )
        page_id, refers_to = (
            fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id and int(page_id),
            "url": (
                None
                if fields["WARC-Target-URI"] == _UNKNOWN_URL
                else fields["WARC-Target-URI"]
            ),
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": (
                int(http_fields["Content-Length"]) if payload is None else len(payload)
            ),
            "payload_digest": digest.hex(),
            "payload": payload,
        }


def _load_decompressor(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the archive's dictionary frame. The dictionary may itself be compressed."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, archive.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("The archive does not begin with a dictionary frame.")
    dictionary = archive.read(size)
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _assign_revisit_targets(pages: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Add ``refers_to``, the canonical page id for duplicates. Only ids and digests are aggregated, never payloads."""
    large_pages = pages.where(f"octet_length(html) >= {settings.min_revisit_bytes}")
    keys = large_pages.selectExpr(
        "page_id AS id",
        "xxhash64(html) AS html_hash",
        "unhex(sha2(html, 256)) AS digest",
    )
    keys = materialize(keys, "payload-digests")
    canonical_ids = aggregate_by(
        keys, ["digest"], refers_to="max(id)", key_rows="count(*)"
    ).where("key_rows > 1")
    duplicates = skew_aware_join(
        keys, canonical_ids, "digest", spread_by="id", array_cells="3"
    ).where("NOT id <=> refers_to")
    duplicates = duplicates.select("id", "html_hash", "refers_to").distinct()
    unmatched, candidates, revisits = prefilter_for_join(
        pages,
        "xxhash64(page_id, xxhash64(html))",
        duplicates,
        "xxhash64(id, html_hash)",
    )
    joined = candidates.join(
        revisits, F.expr("page_id <=> id AND xxhash64(html) = html_hash"), "left"
    )
    return joined.select("page_id", "url", "html", "refers_to").unionByName(
        unmatched, allowMissingColumns=True
    )


def _train_dictionary(pages: DataFrame, date: str, settings: ArchiveSettings) -> bytes:
    """Train a compression dictionary on the records of sampled pages, splitting long records into chunks."""

    def chunk_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            records = [
                format_record(**row, refers_to=None, date=date)
                for row in batch.to_pylist()
            ]
            chunk_size = _TRAINING_CHUNK_BYTES
            chunks = [
                record[start : start + chunk_size]
                for record in records
                for start in range(0, len(record), chunk_size)
            ]
            yield pa.record_batch({"piece": pa.array(chunks, pa.binary())})

    # Chunk the sampled pages within their partitions, so only their keys and a bounded number of chunks are collected.
    keys = hash_sample(
        pages.selectExpr("xxhash64(page_id, url) AS key"),
        settings.training_pieces,
        "key",
    )
    is_sampled = F.expr("xxhash64(page_id, url) = key")
    sampled_pages = pages.join(
        broadcast_if_small(keys, settings.training_pieces), is_sampled, "left_semi"
    )
    chunks = (
        sampled_pages.mapInArrow(chunk_records, "piece binary")
        .orderBy(F.xxhash64("piece"))
        .limit(settings.training_pieces)
    )
    samples = chunks.toArrow()["piece"].to_pylist()
    # Training fails with too few samples, so pad with empty records, which still contribute the headers.
    samples += [
        format_record(page_id, None, "", None, date)
        for page_id in range(32 - len(samples))
    ]
    return zstandard.train_dictionary(
        settings.dictionary_bytes, samples, k=1024, d=8, level=settings.level
    ).as_bytes()


def publish_archives(spark: SparkSession, path: str) -> None:
    """Rename the indexed files to their final names. This last write step is idempotent, so it is safe to retry."""
    folder_uri = Folder(spark, path).uri

    def rename_files(files: Iterator[Row]) -> None:
        fs, base_path = get_arrow_filesystem(folder_uri)
        for (file_name,) in files:
            try:
                fs.move(f"{base_path}/{file_name}.open", f"{base_path}/{file_name}")
            except OSError:
                if not fs.get_file_info(f"{base_path}/{file_name}").is_file:
                    raise

    file_names = read_index(spark, path).select("file").distinct()
    file_names.repartition(spark.sparkContext.defaultParallelism).foreachPartition(
        rename_files
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime.datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder. ``captured_at`` defaults to now.

    Large payloads are deduplicated: the page with the largest id is stored and the others become revisit records. Null
    html is written as an empty payload; a null id or URL reads back as null. Duplicate rows produce duplicate records.
    Other columns are ignored, and empty input produces an index with no archives.
    """
    require_columns(pages, ["page_id", "url", "html"], "pages")
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder_uri = Folder(pages.sparkSession, path).uri
    pages = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id", "url", "coalesce(html, '') AS html"
    )
    records = _assign_revisit_targets(pages, settings)
    dictionary = _train_dictionary(pages, date, settings)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = get_arrow_filesystem(folder_uri)
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            settings.level, zstd_dict, write_checksum=True
        )
        compressed_dict = zstandard.compress(dictionary)
        dictionary_frame = (
            struct.pack(
                _FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(compressed_dict)
            )
            + compressed_dict
        )
        slices = slice_batches_by_bytes(batches)
        for first_batch in slices:
            file_name = (
                f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
            )
            with fs.open_output_stream(
                f"{base_path}/{file_name}.open", compression=None
            ) as archive:
                archive.write(dictionary_frame)
                for batch in chain([first_batch], slices):
                    index_entries = []
                    for row in batch.to_pylist():
                        record_type = (
                            "response" if row["refers_to"] is None else "revisit"
                        )
                        entry = {
                            "page_id": row["page_id"],
                            "record_type": record_type,
                            "file": file_name,
                            "offset": archive.tell(),
                        }
                        length = archive.write(
                            compressor.compress(format_record(**row, date=date))
                        )
                        index_entries.append(entry | {"length": length})
                    yield pa.RecordBatch.from_pylist(index_entries, _INDEX_SCHEMA)
                    if archive.tell() >= settings.file_bytes:
                        break

    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder_uri}/index"
    )
    publish_archives(pages.sparkSession, folder_uri)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``page_id`` and ``record_type``, and the ``file``, ``offset`` and ``length`` of its frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += 512 + len(record["payload"] or b"")
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Stream the records of all archives. A revisit has the size and digest of its full payload, but no ``payload``."""
    folder_uri = Folder(spark, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = get_arrow_filesystem(folder_uri)
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            num_missing = file["records"]
            with fs.open_input_stream(
                f"{base_path}/{file['file']}", compression=None
            ) as archive:
                reader = _load_decompressor(archive).stream_reader(
                    archive, read_across_frames=True
                )
                for records in _batch_records(
                    _parse_records(io.BufferedReader(reader))
                ):
                    num_missing -= len(records)
                    yield records
            if num_missing:
                raise ValueError(
                    f"The archive {file['file']} lacks {num_missing} of the records in its index."
                )

    files = aggregate_by(read_index(spark, path), ["file"], records="count(*)")
    return files.repartition(max(files.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def fetch_record(file_uri: str, offset: int, length: int) -> dict:
    """Fetch one record by its indexed offset and length, reading only the dictionary and the record's frame."""
    fs, file_path = get_arrow_filesystem(file_uri)
    with fs.open_input_file(file_path) as archive:
        record = _load_decompressor(archive).decompress(archive.read_at(length, offset))
    return next(_parse_records(io.BytesIO(record)))
