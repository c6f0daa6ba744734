import pytest

from panelspark.sources import price_files
from panelspark.sources.stores import Store
from panelspark.sources.tables import SCHEMAS
from tests.support import assert_same_rows, day, frame

HEADER = "Date,Open,High,Low,Close,Volume"
CSV_RECORD = "2024-01-01,1,2,3,4,5"

# All of these files, including the malformed ones, are synthetic test data.
FILE_CONTENTS = {
    "Asset_1 (é)+%41.B:X.csv": f"\N{BYTE ORDER MARK}\r\n{HEADER}\r\n\r\n{CSV_RECORD}\r\n  \r\n2024-01-02, 1.5 ,-2e1,+.5,4.",
    "Asset_2.csv": 'Note,Volume,Close,Close,Low,High,Open,"Date"\n"a, ""b"", c",5,"4",9,3,2,1,2024-01-01,extra\n',
    "Asset_3.csv": f'{HEADER}\n2024-02-30,NaN,inf,1d,1e999,"12,400"\n2024-1-2,0x10,,-,N/A,1 2\n{HEADER}\n',
    "Asset_header_only.csv": HEADER,
    "Asset_lower.csv": f"date,Open,High,Low,Close, Volume\n{CSV_RECORD}\n",
    "Asset_blank.csv": "\n" * 60,
    "Asset_empty.csv": None,
    "year=2020/Asset_4.csv": f"{HEADER}\n{CSV_RECORD}\n",
    "Asset_5.CSV": f"{HEADER}\n{CSV_RECORD}\n",
    "../Asset_6.csv": f"{HEADER}\n{CSV_RECORD}\n",
}
EXPECTED_RECORDS = [
    ("Asset_1 (é)+%41.B:X", 1, day(0), 1.0, 2.0, 3.0, 4.0, 5.0),
    ("Asset_1 (é)+%41.B:X", 2, day(1), 1.5, -20.0, 0.5, 4.0, None),
    ("Asset_2", 1, day(0), 1.0, 2.0, 3.0, 4.0, 5.0),
    *(("Asset_3", row_no, *[None] * 6) for row_no in (1, 2, 3)),
]
EXPECTED_REJECTIONS = [
    ("Asset_blank.csv", HEADER),
    ("Asset_empty.csv", HEADER),
    ("Asset_lower.csv", "Date,Volume"),
]


@pytest.fixture(scope="module")
def files():
    return frame(list(FILE_CONTENTS.items()), SCHEMAS["price_files"])


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory):
    path = tmp_path_factory.mktemp("prices") / "with space"
    price_files.unpack_files(files, str(path))
    return path


def test_unpack_preserves_contents_and_prevents_path_traversal(folder):
    written = {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.parent.rglob("*")
        if path.is_file()
    }
    assert written == {
        name: (text or "").encode()
        for name, text in FILE_CONTENTS.items()
        if not name.startswith("..")
    }


def test_columns_are_matched_by_name_and_malformed_fields_are_null(spark, folder):
    result = price_files.read_price_folder(spark, str(folder))
    assert result.bars.orderBy("asset", "row_no").collect() == EXPECTED_RECORDS
    assert sorted(result.rejected.collect()) == EXPECTED_REJECTIONS


@pytest.mark.parametrize("split_bytes", [1, 7, 40])
def test_parsed_rows_are_independent_of_split_size(spark, folder, split_bytes):
    result = price_files.read_price_folder(spark, str(folder), split_bytes)
    assert result.bars.orderBy("asset", "row_no").collect() == EXPECTED_RECORDS
    assert sorted(result.rejected.collect()) == EXPECTED_REJECTIONS


def test_parsing_files_table_matches_reading_folder(spark, files, folder):
    assert_same_rows(
        price_files.parse_price_files(files).bars,
        price_files.read_price_folder(spark, str(folder)).bars,
    )


def test_rows_rejections_and_signature_use_same_listing_snapshot(spark, tmp_path):
    (tmp_path / "Asset_folder.csv").mkdir()
    for name in ("Asset_1.csv", "Asset_folder.csv/Asset_2.csv"):
        (tmp_path / name).write_text(f"{HEADER}\n{CSV_RECORD}")
    (tmp_path / "Asset_empty.csv").touch()
    listing = price_files.list_price_files(spark, str(tmp_path))
    original_signature = price_files.list_price_files(spark, str(tmp_path)).signature()

    for name in ("Asset_1.csv", "Asset_late.csv"):
        (tmp_path / name).write_text(f"{HEADER}\n{CSV_RECORD}0\n{CSV_RECORD}\n")
    (tmp_path / "Asset_late_and_empty.csv").touch()
    result = price_files.read_price_files(listing)
    assert result.bars.collect() == [("Asset_1", 1, day(0), 1, 2, 3, 4, 5)]
    assert result.rejected.collect() == [("Asset_empty.csv", HEADER)]
    assert (
        original_signature
        == listing.signature()
        != price_files.list_price_files(spark, str(tmp_path)).signature()
    )


def test_rejected_files_are_reported_or_raise_in_strict_mode(
    spark, folder, tmp_path, caplog
):
    price_files.load_price_folder(spark, str(folder), str(tmp_path))
    assert sorted(Store(spark, str(tmp_path)).read().collect()) == EXPECTED_REJECTIONS
    assert "Asset_lower.csv lacks Date,Volume" in caplog.text
    with pytest.raises(price_files.RejectedFilesError, match="Asset_empty.csv"):
        price_files.load_price_folder(spark, str(folder), str(tmp_path), strict=True)


def test_missing_folder_raises_and_empty_folder_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        price_files.read_price_folder(spark, str(tmp_path / "absent"))
    assert price_files.read_price_folder(spark, str(tmp_path)).bars.isEmpty()


def test_audit_has_a_row_for_every_file(files):
    audit = {
        row.file_path: row[1:] for row in price_files.audit_price_files(files).collect()
    }
    assert audit.keys() == FILE_CONTENTS.keys()
    assert audit["Asset_3.csv"] == ("accepted", None, 3, 3, 3)
    assert audit["Asset_header_only.csv"] == ("accepted", None, 0, 0, 0)
    assert audit["Asset_empty.csv"] == ("rejected", HEADER, None, None, None)
    assert (
        audit["Asset_5.CSV"]
        == audit["year=2020/Asset_4.csv"]
        == ("ignored", None, None, None, None)
    )
