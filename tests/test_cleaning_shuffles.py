"""Tests that cleaning shuffles stored bars once and deduplicates skewed assets before the shuffle."""

import pytest

from panelspark.operators import cleaning
from panelspark.plans import prices
from tests.disk_use import list_shuffle_files
from tests.support import (
    NAN,
    assert_same_rows,
    make_bar,
    bars,
    day,
    make_random_walk,
    weekday,
    make_weekday_bars,
)

BASELINE_BARS = make_weekday_bars(
    {f"A{seed}": make_random_walk(seed, 500).tolist() for seed in range(20)}
)


def measure_shuffle_bytes(df) -> int:
    files_before = list_shuffle_files()
    df.collect()
    return sum(path.stat().st_size for path in list_shuffle_files() - files_before)


def test_stored_bars_are_shuffled_once(spark, tmp_path):
    bars(BASELINE_BARS).write.parquet(path := f"{tmp_path}/price_bars.parquet")
    single_shuffle_bytes = measure_shuffle_bytes(
        spark.read.parquet(path).drop("received_at").repartition("asset")
    )
    assert (
        0
        < measure_shuffle_bytes(prices.clean_panel(spark, str(tmp_path)))
        < 1.2 * single_shuffle_bytes
    )


def test_skewed_asset_duplicates_are_not_shuffled():
    duplicates = [
        make_bar(len(BASELINE_BARS) + n, "A0", weekday(n % 5), close)
        for n, close in enumerate(make_random_walk(0, 20_000))
    ]
    baseline_bytes, skewed_bytes = (
        measure_shuffle_bytes(cleaning.clean_bars(bars(rows), stored=True))
        for rows in (BASELINE_BARS, BASELINE_BARS + duplicates)
    )
    assert 0 < skewed_bytes < 1.2 * baseline_bytes


@pytest.mark.parametrize("most_crowded", [0, 10])
def test_deduplication_keeps_first_bar_regardless_of_skew(monkeypatch, most_crowded):
    monkeypatch.setattr(cleaning, "MAX_CROWDED_ASSETS", most_crowded)
    rows = [
        make_bar(9 - n, asset, day(n % 2), float(n))
        for asset in ("crowded", None)
        for n in range(6)
    ]
    rows += [
        make_bar(5, "A", day(0), 1.0),
        make_bar(4, "A", day(0), NAN),
        make_bar(3, "A", None, 2.0),
        make_bar(6, "A", day(30), 3.0),
    ] * 2
    rows += [(None, *make_bar(0, "A", day(offset), 7.0)[1:]) for offset in (8, 30)]
    assert_same_rows(
        cleaning.deduplicate_bars_by_asset(bars(rows)),
        cleaning.first_bars(bars(rows)),
        tolerance=0,
    )
