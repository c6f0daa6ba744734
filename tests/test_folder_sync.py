import dataclasses
import os
import shutil
from pathlib import Path

import pytest

from panelspark.__main__ import main
from panelspark.jobs import folder_sync
from panelspark.jobs.folder_sync import FileChanges, FolderFeatureStore
from panelspark.operators.cleaning import clean_bars
from panelspark.operators.features import FeatureConfig, build_features
from panelspark.sources.price_files import RejectedFilesError, read_price_folder
from panelspark.sources.scratch import materialize
from tests.support import (
    Stopped,
    assert_same_rows,
    make_random_walk,
    fail_at_write,
    weekday,
)

CONFIG = FeatureConfig(
    momentum_windows=(1,), volatility_windows=(21,), volume_windows=(5,)
)
NUM_DAYS = 280


def export_prices(prices_dir: Path, asset_id: int, days: int = NUM_DAYS) -> Path:
    closes = enumerate(make_random_walk(asset_id, days).tolist())
    lines = (
        f"{weekday(n)},{close},{close + 1},{close - 1},{close},{100 + n % 7}"
        for n, close in closes
    )
    (path := prices_dir / f"Asset_{asset_id}.csv").write_text(
        "\n".join(["Date,Open,High,Low,Close,Volume", *lines])
    )
    return path


def rebuild_features(spark, prices_dir: Path, config: FeatureConfig = CONFIG):
    panel = materialize(
        clean_bars(read_price_folder(spark, str(prices_dir)).bars, "row_no"), "panel"
    )
    return build_features(panel, config).toArrow()


@pytest.fixture(scope="module")
def first_sync(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("first-sync")
    (root / "prices").mkdir()
    for asset_id in range(5):
        export_prices(root / "prices", asset_id)
    assert FolderFeatureStore(spark, str(root / "store"), CONFIG).sync(
        str(root / "prices")
    ) == FileChanges(added=5)
    return root


@pytest.fixture
def prices(first_sync, tmp_path) -> Path:
    return shutil.copytree(first_sync / "prices", tmp_path / "prices")


@pytest.fixture
def store(spark, first_sync, tmp_path) -> FolderFeatureStore:
    return FolderFeatureStore(
        spark, str(shutil.copytree(first_sync / "store", tmp_path / "store")), CONFIG
    )


def test_sync_matches_full_rebuild_without_reading_unchanged_files(
    spark, prices, store
):
    export_prices(prices, 0, NUM_DAYS - 9)
    export_prices(prices, 5)
    (prices / "Asset_1.csv").unlink()
    (prices / "Asset_2.csv").write_text("Date,Open,High,Low,Close")
    expected = rebuild_features(spark, prices)

    # Corrupt the file but preserve its size and mtime, so the sync could only detect it by reading the file.
    unchanged_path = prices / "Asset_3.csv"
    original_stat = (prices / "Asset_3.csv").stat()
    unchanged_path.write_text("?" * original_stat.st_size)
    os.utime(unchanged_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    assert store.sync(str(prices)) == FileChanges(added=1, rewritten=2, removed=1)
    assert len(expected) > 0
    assert_same_rows(store.read(), expected)
    missing_columns = dict(
        store.files.read().select("file_path", "missing_columns").collect()
    )
    assert missing_columns == {
        f"Asset_{n}.csv": "Volume" if n == 2 else None for n in (0, 2, 3, 4, 5)
    }


def test_new_day_rewrites_one_month_partition_and_noop_sync_writes_nothing(
    prices, store, tmp_path
):
    before = set(Path(store.factors.path).rglob("*.parquet"))
    export_prices(prices, 0, NUM_DAYS + 1)
    export_prices(prices, 1)
    assert store.sync(str(prices)) == FileChanges(rewritten=2)
    assert {
        path.parent.name
        for path in before ^ set(Path(store.factors.path).rglob("*.parquet"))
    } == {"month=202501"}

    before = set(tmp_path.rglob("*"))
    assert (
        store.sync(str(prices)) == FileChanges() and set(tmp_path.rglob("*")) == before
    )


@pytest.mark.parametrize("stopped_write", [4, 5])
def test_interrupted_sync_recovers_after_source_folder_changes(
    spark, prices, store, stopped_write, monkeypatch
):
    monkeypatch.setattr(folder_sync, "MAX_NAMED_ASSETS", 0)
    export_prices(prices, 5)
    transient_path = export_prices(prices, 6, days=3)
    with pytest.raises(Stopped), fail_at_write(stopped_write):
        store.sync(str(prices))
    transient_path.unlink()
    store.sync(str(prices))
    assert_same_rows(store.read(), rebuild_features(spark, prices))
    assert store.factors.read().where("asset = 'Asset_6'").isEmpty()


def test_strict_sync_fails_on_invalid_file_without_modifying_store(prices, store):
    (prices / "Asset_0.csv").write_text("")
    versions = store.factors.version(), store.files.version()
    with pytest.raises(RejectedFilesError, match="Asset_0.csv"):
        store.sync(str(prices), strict=True)
    assert (store.factors.version(), store.files.version()) == versions


def test_config_change_triggers_full_rebuild(spark, prices, store, tmp_path):
    new_config = dataclasses.replace(CONFIG, rsi_period=5)
    reopened_store = FolderFeatureStore(spark, str(tmp_path / "store"), new_config)
    assert reopened_store.sync(str(prices)) == FileChanges(added=5)
    assert_same_rows(reopened_store.read(), rebuild_features(spark, prices, new_config))


def test_cli_syncs_empty_folder(spark, tmp_path):
    main(["sync", str(tmp_path), str(tmp_path / "store")])
    assert FolderFeatureStore(spark, str(tmp_path / "store")).read().collect() == []
