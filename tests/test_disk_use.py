"""Tests that wide rows are not shuffled and that completed writes clean up their shuffle files."""

import time

import pyarrow.parquet as pq
from panelspark.jobs.research import ArtifactPaths
from panelspark.sources.scratch import SHUFFLE_CLEANUP_SETTING, materialize
from panelspark.sources.stores import Store
from tests.disk_use import explain_store_writes, list_shuffle_files
from tests.support import column, day, frame

DATED_SCHEMA = "asset string, trade_date date, value int"


def test_completed_write_cleans_up_shuffle_files(spark, tmp_path):
    df = frame([("A", day(n), n) for n in (0, 40)], DATED_SCHEMA).repartition("asset")
    files_before = list_shuffle_files()
    materialize(df, "rows")
    Store(spark, str(tmp_path / "store"), dated_by="trade_date").replace(df)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_research_features_are_stored_without_shuffle_or_sort(
    spark, tmp_path, monkeypatch, capsys
):
    explain_store_writes(monkeypatch)
    store = ArtifactPaths(spark, str(tmp_path)).features
    store.replace(frame([("A", day(n), n) for n in (0, 40)], DATED_SCHEMA))
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Sort" not in plan
    assert column(store.read(), "value") == [0, 40]
