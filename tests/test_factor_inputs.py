"""Tests that the scratch feature store saves space by storing some factors' inputs and recomputing them losslessly."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelspark.functions.frames import with_columns
from panelspark.operators.cleaning import clean_bars
from panelspark.operators.features import FeatureConfig, build_features
from panelspark.plans import research
from panelspark.sources.stores import Store, StoreError
from tests.support import bars, day, frame, make_random_walk, make_weekday_bars


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory) -> tuple[Store, Store]:
    """Build compact and full feature stores from unrounded synthetic prices with a gap, a zero and a negative close."""
    data_dir = tmp_path_factory.mktemp("prices")
    closes = {f"A{seed}": make_random_walk(seed, 900).tolist() for seed in range(12)}
    closes["A0"][300:303] = None, 0.0, -2.5
    raw_df = with_columns(
        bars(make_weekday_bars(closes)), volume="100D * pmod(hash(seq), 5000)"
    )
    raw_df.write.parquet(f"{data_dir}/price_bars.parquet")
    return tuple(
        research._prepare_feature_store(spark, str(data_dir), output_dir).features
        for output_dir in (None, f"{data_dir}/out")
    )


def get_compressed_column_bytes(store: Store, *name_substrings: str) -> int:
    footers = map(
        pq.read_metadata, Path(store.path.removeprefix("file:")).glob("*.parquet")
    )
    chunks = [
        chunk
        for footer in footers
        for row_group in footer.to_dict()["row_groups"]
        for chunk in row_group["columns"]
    ]
    matching_chunks = (
        chunk
        for chunk in chunks
        if any(substring in chunk["path_in_schema"] for substring in name_substrings)
    )
    return sum(chunk["total_compressed_size"] for chunk in matching_chunks)


def test_compact_store_is_lossless(stores):
    compact_df, full_df = (store.read() for store in stores)
    assert compact_df.dtypes == full_df.dtypes
    assert sorted(compact_df.collect()) == sorted(full_df.collect()) != []


def test_compact_returns_use_under_half_the_storage(stores):
    return_columns = (
        "ret_3d",
        "ret_5d",
        "ret_10d",
        "ret_21d",
        "ret_63d",
        "momentum_126d",
        "momentum_252d",
        "fwd_return",
    )
    compact_bytes, full_bytes = (
        get_compressed_column_bytes(store, "nearby_closes", *return_columns)
        for store in stores
    )
    assert 0 < compact_bytes < full_bytes / 2


def test_compact_cross_sectional_z_scores_use_under_half_the_storage(stores):
    compact_bytes, full_bytes = (
        get_compressed_column_bytes(store, "cs_ret_1d_z", "cs_vol_21d_z")
        for store in stores
    )
    assert 0 < compact_bytes < full_bytes / 2


def test_compact_z_scores_of_integer_volumes_use_less_storage(stores):
    compact_bytes, full_bytes = (
        get_compressed_column_bytes(store, "vol_z_", "mean_volume_") for store in stores
    )
    assert 0 < compact_bytes < 0.7 * full_bytes


def test_factors_are_recomputed_for_custom_windows_and_unlabelled_rows(spark, tmp_path):
    config = FeatureConfig(momentum_windows=(15, 2), volume_windows=(7,))
    store = Store(spark, str(tmp_path / "store"))
    panel = clean_bars(
        bars(
            make_weekday_bars(
                {
                    asset: make_random_walk(seed, 270).tolist()
                    for seed, asset in enumerate("ABC")
                }
            )
        )
    )
    features_df = build_features(panel, config, labelled=False, with_inputs=True)
    store.replace(
        features_df, config.implied_in(features_df), hidden=config.input_columns
    )
    assert (
        sorted(store.read().collect())
        == sorted(build_features(panel, config, labelled=False).collect())
        != []
    )


def test_hidden_columns_are_never_returned(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    visible_schema = "asset string, trade_date date, twice int"
    df = frame([("A", day(0), 2, 1)], f"{visible_schema}, half int")
    with pytest.raises(StoreError, match="hidden"):
        Store(spark, store.path, dated_by="trade_date").replace(df, hidden=["half"])
    store.replace(df, {"twice": "2 * half"}, hidden=["half"])
    assert store.read().collect() == [("A", day(0), 2)]
    store.append(frame([("A", day(1), 7)], visible_schema))
    assert sorted(store.read().collect()) == [("A", day(0), 2), ("A", day(1), 7)]
