"""Tests that feature rows that cannot match a signal are filtered out before the join."""

import pytest

from panelspark.functions import frames
from panelspark.operators.signals import (
    prefilter_by_keys,
    join_signals,
    join_stored_signals,
)
from tests.support import day, frame


@pytest.mark.parametrize("broadcast_cells, kept", [(100, 4), (-1, 12)])
def test_prefilters_assets_and_dates_without_signals(
    monkeypatch, broadcast_cells, kept
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_CELLS", broadcast_cells)
    features_df = frame(
        [(asset, day(n), n) for asset in "ABC" for n in range(4)],
        "asset string, trade_date date, x int",
    )
    signal_rows = [
        ("A", day(1), 0.5),
        ("A", day(1), 0.5),
        ("B", day(2), None),
        (None, None, 1.0),
    ]
    signals_df = frame(signal_rows, "asset string, trade_date date, score double")
    assert prefilter_by_keys(features_df, signals_df).count() == kept
    joined_df = join_stored_signals(
        features_df, {"score": signals_df.withColumnRenamed("trade_date", "date")}
    )
    assert sorted(joined_df.collect()) == sorted(
        join_signals(features_df, signals_df, ["score"]).collect()
    )
