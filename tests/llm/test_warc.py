import datetime
import hashlib
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from panelspark.llm import warc
from tests.llm.corpus import prose, add_conflicting_columns
from tests.support import frame

PAGES_SCHEMA = "page_id bigint, url string, html string"
COPIED, SMALL = "é" * 500, "x" * 999
# Synthetic page: the URL attempts header injection and the payload mimics a WARC record.
HEADER_INJECTION_PAGE = (
    8,
    "http://example.com/\r\nWARC-Type: revisit",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
)
ROWS = [
    *((page_id, "http://example.com/", COPIED) for page_id in (1, 3, 2, 2, None)),
    *((page_id, "http://example.com/", SMALL) for page_id in (4, 5)),
    (6, None, None),
    (7, "", prose(7, 300_000)),
    HEADER_INJECTION_PAGE,
    *(
        (
            n,
            f"http://example.com/{n}",
            f"<html><body><p>{prose(n, 30)}</p></body></html>",
        )
        for n in range(10, 200)
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "crawl"
    pages = add_conflicting_columns(frame(ROWS, PAGES_SCHEMA).coalesce(2))
    captured_at = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
    warc.write_archives(
        pages, str(path), captured_at, warc.ArchiveSettings(file_bytes=1000)
    )
    return path


def test_rows_round_trip_with_large_duplicates_as_revisits_of_max_page_id(
    spark, folder
):
    expected = Counter()
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 3, None)
            if html == COPIED and page_id != 3
            else ("response", None, payload)
        )
        expected[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields
        ] += 1
    records = warc.read_archives(spark, str(folder)).collect()
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert (
        Counter(tuple(record[name] for name in columns) for record in records)
        == expected
    )
    urls = {record.page_id: record.url for record in records}
    assert (urls[6], urls[7], urls[8]) == (
        None,
        "",
        "http://example.com/%0D%0AWARC-Type:%20revisit",
    )


def test_archive_has_dictionary_frame_then_one_frame_per_record(spark, folder):
    index = warc.read_index(spark, str(folder)).collect()
    entry = next(entry for entry in index if entry.page_id == 150)
    content = (folder / entry.file).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    assert 8 + dictionary_size + sum(
        other.length for other in index if other.file == entry.file
    ) == len(content)

    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + dictionary_size])
    )
    record_frame = content[entry.offset : entry.offset + entry.length]
    record = zstandard.ZstdDecompressor(dictionary).decompress(record_frame)
    assert (
        zstandard.get_frame_parameters(record_frame).dict_id
        == dictionary.dict_id()
        != 0
    )
    assert (
        record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"2024-01-01T00:00:00Z" in record
    )
    assert entry.length < 0.6 * len(zstandard.compress(record))
    assert (
        warc.fetch_record(f"file:{folder / entry.file}", entry.offset, entry.length)[
            "page_id"
        ]
        == 150
    )
    assert len({other.file for other in index}) > 2


def test_orphan_files_are_ignored_and_overwrite_is_rejected(spark, folder):
    (folder / "000000-lost.warc.zst").write_bytes(
        next(folder.glob("*.warc.zst")).read_bytes()
    )
    assert warc.read_archives(spark, str(folder)).count() == len(ROWS)
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(frame([], PAGES_SCHEMA), str(folder))


def test_truncated_archive_raises_on_read(spark, tmp_path):
    warc.write_archives(frame(ROWS[-1:], PAGES_SCHEMA), str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.zst")
    # Simulate corruption by truncating the file.
    archive.write_bytes(archive.read_bytes()[:-20])
    with pytest.raises(PythonException):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_round_trips(spark, tmp_path):
    warc.write_archives(frame([], PAGES_SCHEMA), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).collect() == []
