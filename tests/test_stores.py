import itertools
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import PipelineModel

from panelspark.sources import stores
from panelspark.sources.scratch import materialize, scratch_scope, shared_folder
from panelspark.sources.stores import BatchTable, Journal, ModelStore, Store, StoreError
from tests.support import Stopped, column, day, frame, fail_at_rename

SCHEMA = "id int, value string"
DATED_SCHEMA = "asset string, trade_date date, value int"


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "store"


@pytest.fixture
def monthly(spark, folder):
    return Store(spark, str(folder), dated_by="trade_date")


@pytest.fixture
def start_new_run(monkeypatch):
    """Return a callable that simulates an application restart by clearing the record of this run's writes."""
    return lambda: monkeypatch.setattr(stores, "_own_entries", {})


def make_dated_df(values_by_day: dict[int, int]):
    return frame(
        [("A", day(offset), value) for offset, value in values_by_day.items()],
        DATED_SCHEMA,
    )


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def read_raw_parquet_values(folder: Path) -> list[int]:
    """Return the sorted values from all Parquet files under the folder, bypassing store metadata."""
    return sorted(
        value
        for path in list_data_files(folder)
        for value in pq.ParquetFile(path).read()["value"].to_pylist()
    )


@pytest.mark.parametrize("dated_by", [None, "trade_date"])
def test_replace_deletes_old_files_and_external_readers_see_only_latest_rows(
    spark, tmp_path, folder, dated_by
):
    for values_by_day in ({-1: 1, 0: 1}, {0: 2, 400: 2}, {0: 3, 40: 4}):
        Store(spark, str(folder), dated_by=dated_by).replace(
            make_dated_df(values_by_day)
        )
    assert column(spark.read.parquet(str(folder)), "value") == [3, 4]
    assert sorted(pq.read_table(folder)["value"].to_pylist()) == [3, 4]
    assert duckdb.sql(f"SELECT sum(value) FROM '{folder}/**/*.parquet'").fetchall() == [
        (7,)
    ]
    assert list(tmp_path.iterdir()) == [folder] and read_raw_parquet_values(
        tmp_path
    ) == [3, 4]


def test_replace_preserves_unmanaged_files(spark, folder):
    folder.mkdir()
    (folder / "notes.txt").write_text("keep")
    store = Store(spark, str(folder), ["id"])
    for row in ((1, "old"), (2, "new")):
        store.replace(frame([row], SCHEMA))
    assert (
        store.read().collect() == [(2, "new")]
        and (folder / "notes.txt").read_text() == "keep"
    )


def test_replace_rejects_folder_with_unmanaged_parquet_data(folder, monthly):
    make_dated_df({0: 1}).write.parquet(str(folder))
    with pytest.raises(StoreError, match="other Parquet data"):
        monthly.replace(make_dated_df({0: 2}))
    assert read_raw_parquet_values(folder) == [1]


def test_superseded_files_from_previous_run_are_archived_not_deleted(
    folder, monthly, start_new_run
):
    monthly.replace(make_dated_df({0: 1, 40: 2, 80: 3}))
    start_new_run()
    for values_by_day in ({0: 4}, {0: 5, 40: 6}, {0: 7, 40: 8}):
        monthly.upsert(make_dated_df(values_by_day))
    assert read_raw_parquet_values(folder) == [3, 7, 8]
    assert sorted(
        read_raw_parquet_values(Path(urlparse(path).path))
        for path in monthly.superseded()
    ) == [[1], [2]]


def test_upsert_applies_latest_change_per_key(spark, folder):
    store = Store(spark, str(folder), ["id"])
    store.upsert(frame([(1, "a"), (2, "a"), (3, "a"), (None, "a")], SCHEMA))
    store.upsert(
        frame(
            [(1, "b", False), (2, None, True), (3, None, True)],
            f"{SCHEMA}, gone boolean",
        ),
        deleted="gone",
    )
    assert dict(store.read().collect()) == {1: "b", None: "a"}
    store.upsert(frame([(1, None), (2, "c"), (None, "d")], SCHEMA))
    assert store.read().orderBy("id").collect() == [(None, "d"), (1, None), (2, "c")]


def test_upsert_rewrites_only_affected_partitions(folder, monthly):
    schema = "value int, asset string, trade_date date"
    monthly.replace(
        frame([(0, "A", day(offset)) for offset in (-1, 0, 5, 40, 400)], schema)
    )
    files_before = list_data_files(folder)
    monthly.upsert(
        frame(
            [(1, "A", day(5), False), (None, "A", day(40), True)],
            f"{schema}, gone boolean",
        ),
        "gone",
    )
    assert (monthly.read().columns[0], column(monthly.read(), "value")) == (
        "value",
        [0, 0, 1, 0],
    )
    assert {path.parent.name for path in files_before - list_data_files(folder)} == {
        "month=202401",
        "month=202402",
    }
    assert {path.parent.name for path in list_data_files(folder) - files_before} == {
        "month=202401"
    }


def test_date_filtered_reads_prune_partitions(monthly):
    monthly.replace(make_dated_df({offset: offset for offset in (-1, 0, 5, 40, 400)}))
    range_df = monthly.read(since=day(1), until=day(35))
    dates_df = monthly.read_dates([day(5), day(400)])
    assert (column(range_df, "value"), column(dates_df, "value")) == ([5], [5, 400])
    assert sorted(Path(file).parent.name for file in range_df.inputFiles()) == [
        "month=202401",
        "month=202402",
    ]
    assert sorted(Path(file).parent.name for file in dates_df.inputFiles()) == [
        "month=202401",
        "month=202502",
    ]
    assert monthly.read_dates([]).collect() == []


def test_upsert_with_different_partitioning_preserves_rows(spark, folder, monthly):
    monthly.replace(make_dated_df({0: 1, 40: 2}))
    Store(spark, str(folder)).upsert(make_dated_df({0: 3}))
    monthly.upsert(make_dated_df({80: 4}))
    assert column(monthly.read(), "value") == [3, 2, 4] and read_raw_parquet_values(
        folder
    ) == [2, 3, 4]


def test_failed_write_preserves_existing_data_and_leaves_no_orphan_files(
    spark, tmp_path, folder
):
    store = Store(spark, str(folder), ["id"])
    store.replace(frame([(1, "kept")], SCHEMA))
    files_before = list_data_files(tmp_path)
    with pytest.raises(SparkRuntimeException, match="lost"):
        store.replace(
            spark.range(0, 9, 1, 1).selectExpr(
                "id", "IF(id = 8, raise_error('lost'), 'x') AS value"
            )
        )
    assert (
        store.read().collect() == [(1, "kept")]
        and list_data_files(tmp_path) == files_before
    )


def test_write_is_atomic_when_interrupted_at_any_rename(spark, tmp_path, start_new_run):
    outcomes = []
    for rename_number in itertools.count(1):
        store = Store(spark, str(tmp_path / str(rename_number)), dated_by="trade_date")
        store.replace(make_dated_df({-1: 1, 0: 2}))
        try:
            with fail_at_rename(rename_number):
                store.replace(make_dated_df({0: 3, 40: 4}))
            break
        except Stopped:
            start_new_run()
        outcomes.append(column(store.read(), "value"))
        assert read_raw_parquet_values(Path(store.path)) == outcomes[-1]
    assert outcomes == [[1, 2]] * 2 + [[3, 4]] * 6


def test_unwritable_path_missing_store_and_reserved_column_raise_store_error(
    spark, tmp_path, monthly
):
    (tmp_path / "file").write_text("")
    store = Store(spark, str(tmp_path / "file" / "store"))
    with pytest.raises(StoreError, match="Cannot write"):
        store.replace(frame([], SCHEMA))
    with pytest.raises(StoreError, match="No store"):
        store.read()
    with pytest.raises(StoreError, match="'month'"):
        monthly.replace(make_dated_df({0: 1}).withColumnRenamed("value", "Month"))


def test_empty_store_preserves_schema_for_all_readers(spark, folder, monthly):
    sample_rows = [("A", None, 0), ("A", day(0), 1)]
    for rows in ([], sample_rows, []):
        monthly.replace(frame(rows, DATED_SCHEMA))
        assert monthly.read().orderBy("value").collect() == rows
        assert (
            monthly.read().columns
            == spark.read.parquet(str(folder)).columns[:3]
            == ["asset", "trade_date", "value"]
        )


@pytest.mark.parametrize("dated_by", [None, "trade_date"])
def test_empty_upsert_creates_no_files(spark, tmp_path, folder, dated_by):
    store = Store(spark, str(folder), dated_by=dated_by)
    store.replace(make_dated_df({0: 1}))
    paths_before = set(tmp_path.rglob("*"))
    store.upsert(make_dated_df({}))
    assert set(tmp_path.rglob("*")) == paths_before


def test_batch_append_is_idempotent_and_skips_empty_batches(spark, folder):
    table = BatchTable(spark, str(folder), SCHEMA)
    table.append(frame([], SCHEMA), 0)
    assert (table.read().collect(), table.last_batch()) == ([], None)
    for batch_id in (9, 10):
        table.append(frame([(batch_id, "x")], SCHEMA), batch_id)
    files_before = list_data_files(folder)
    table.append(frame([(10, "replayed")], SCHEMA), 10)
    table.append(frame([], SCHEMA), 11)
    assert list_data_files(folder) == files_before and table.last_batch() == 10
    assert (sorted(table.read().collect()), table.read(10).collect()) == (
        [(9, "x"), (10, "x")],
        [(10, "x")],
    )
    assert spark.read.parquet(str(folder)).count() == 2


def test_journal_preserves_other_keys_and_deletes_only_its_own_files(spark, folder):
    Journal(spark, str(folder)).record(first=1, second=1)
    journal = Journal(spark, str(folder))
    for value in (2, 3, 4):
        journal.record(second=value)
    assert (
        journal.read() == {"first": 1, "second": 4}
        and len(list(folder.glob("*.json"))) == 2
    )


def test_model_save_deletes_superseded_models_from_current_run_only(
    spark, folder, monkeypatch
):
    model_store = ModelStore(spark, str(folder))
    model_store.save(PipelineModel([]))
    (previous_run_path,) = folder.glob("model-*")
    monkeypatch.setattr(stores, "_own_models", set())
    for pipeline in (PipelineModel([]), PipelineModel([])):
        model_store.save(pipeline)
    assert (
        model_store.load().uid == pipeline.uid
        and len(list(folder.glob("model-*"))) == 2
    )
    assert [Path(urlparse(path).path) for path in model_store.superseded()] == [
        previous_run_path
    ]


def test_materialize_writes_to_checkpoint_dir_and_is_idempotent(spark):
    materialized_df = materialize(spark.range(3), "ids")
    assert materialized_df.inputFiles() and all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialize(materialized_df, "again") is materialized_df


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    unscoped_df = materialize(spark.range(3), "ids")
    with scratch_scope():
        scoped_files = materialize(spark.range(3), "ids").inputFiles()
    assert unscoped_df.count() == 3
    assert scoped_files and not any(
        Path(urlparse(file).path).exists() for file in scoped_files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
