"""Test that implied columns (derived from the same row) are omitted on write and recomputed exactly on read."""

import pytest

from panelspark.operators.cleaning import clean_bars
from panelspark.operators.features import FeatureConfig, build_features
from panelspark.plans import research
from panelspark.sources.scratch import materialize
from panelspark.sources.stores import Store, StoreError
from tests.support import bars, day, frame, make_random_walk, make_weekday_bars

DOUBLED_SCHEMA = "asset string, trade_date date, twice int, value int"


def test_scratch_feature_store_reconstructs_full_matrix_from_fewer_columns(
    spark, tmp_path, monkeypatch
):
    closes = {
        name: make_random_walk(seed, 270).tolist() for seed, name in enumerate("ABC")
    }
    matrix = materialize(
        build_features(clean_bars(bars(make_weekday_bars(closes)))), "matrix"
    )
    monkeypatch.setattr(research, "feature_matrix", lambda *_: matrix)
    scratch_store = research._prepare_feature_store(spark, "").features
    assert scratch_store.read().dtypes == matrix.dtypes
    assert sorted(scratch_store.read().collect()) == sorted(matrix.collect()) != []
    assert (
        len(spark.read.parquet(scratch_store.path).columns) == len(matrix.columns) - 11
    )
    persistent_store = research._prepare_feature_store(
        spark, "", str(tmp_path)
    ).features
    assert spark.read.parquet(persistent_store.path).dtypes == matrix.dtypes


def test_long_momentum_is_implied_only_by_return_with_same_window():
    implied = FeatureConfig(momentum_windows=(2, 21)).implied_factors
    assert implied["momentum_21d"] == implied["mom_21d"] == "ret_21d"
    assert "momentum_63d" not in implied


def test_upsert_preserves_implied_column_values(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    rows = [("A", day(0), 2, 1), ("A", day(40), 4, 2)]
    with pytest.raises(StoreError, match="implied"):
        Store(spark, store.path, dated_by="trade_date").replace(
            frame(rows, DOUBLED_SCHEMA), {"twice": "2 * value"}
        )
    with pytest.raises(StoreError, match="implied"):
        store.replace(frame(rows, DOUBLED_SCHEMA), {"twice": "string(value)"})
    store.replace(frame(rows, DOUBLED_SCHEMA), {"twice": "2 * value"})
    store.upsert(frame([("A", day(40), 7, 3)], DOUBLED_SCHEMA))
    assert sorted(store.read().collect()) == [rows[0], ("A", day(40), 7, 3)]
