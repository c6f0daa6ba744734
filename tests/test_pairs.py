import math

import numpy as np
import pytest
from pytest import approx

from panelspark.operators import pairs
from panelspark.operators.cointegration import cointegration_tests, unit_root_pvalue
from tests.brute_force import reference_engle_granger
from tests.support import column, day, frame, make_random_walk, weekday

ALIGNED_SCHEMA = (
    "asset_a string, asset_b string, trade_date date, close_a double, close_b double"
)
CLOSES_SCHEMA = "asset string, trade_date date, close_price double"
DATE_KEY = ("trade_date",)


def make_aligned_df(**legs):
    rows = [
        (name, "hedge", day(n), *closes)
        for name, pair in legs.items()
        for n, closes in enumerate(zip(*pair))
    ]
    return frame(rows[::-1], ALIGNED_SCHEMA)


def make_mean_reverting_series(
    seed: int, length: int, pull: float = 0.3, echo: float = 0.0
) -> np.ndarray:
    values = [0.0, 0.0]
    for shock in np.random.default_rng(seed).normal(0, 0.1, length):
        values.append(
            (1 - pull) * values[-1] + echo * (values[-1] - values[-2]) + shock
        )
    return np.array(values[2:])


def test_cointegration_matches_reference_engle_granger():
    legs = {}
    for seed, length in enumerate((50, 51, 120, 400, 900)):
        hedge = make_random_walk(seed, length)
        legs[f"tied_{length}"] = (
            2 * hedge + make_mean_reverting_series(seed + 10, length, echo=0.6),
            hedge,
        )
        legs[f"free_{length}"] = make_random_walk(seed + 20, length), hedge
    results = {
        row.asset_a: row
        for row in cointegration_tests(make_aligned_df(**legs)).collect()
    }
    for name, (a, b) in legs.items():
        assert (results[name].lag_count, results[name].tau) == approx(
            reference_engle_granger(a, b), rel=1e-8
        )
    assert results["tied_900"].lag_count > 0
    assert results["tied_900"].pvalue < 0.001 < 0.05 < results["free_900"].pvalue


def test_cointegration_handles_degenerate_pairs():
    walk = make_random_walk(1, 80)
    legs = {
        "short": (walk[:49], walk[1:50]),
        "flat": (walk, [0.1] * 80),
        "linear": (3 * walk + 1, walk),
    }
    results = {
        row.asset_a: row[2:]
        for row in cointegration_tests(make_aligned_df(**legs)).collect()
    }
    assert results == {
        "short": (49, None, None, None),
        "flat": (80, None, None, None),
        "linear": (80, None, None, 0),
    }


def test_pvalues_at_published_critical_values():
    taus = (-20, -3.896, -3.336, -3.044, 1)
    assert [unit_root_pvalue(tau) for tau in taus] == approx(
        [0, 0.01, 0.05, 0.1, 1], abs=5e-4
    )


def test_hedge_ratio_and_half_life():
    trend = np.arange(1.0, 51)
    decay = 0.9 ** np.arange(60)
    wave = np.cos(np.arange(60.0))
    spreads = {"in": decay, "out": 1 / decay}
    uncorrelated = {
        name: wave - np.polyval(np.polyfit(spread, wave, 1), spread)
        for name, spread in spreads.items()
    }
    aligned_df = make_aligned_df(
        line=(3 + 2 * trend, trend),
        short=(trend[1:], trend[1:]),
        flat_hedge=(trend, [0.1] * 50),
        fading=(decay + uncorrelated["in"], uncorrelated["in"]),
        growing=(1 / decay + uncorrelated["out"], uncorrelated["out"]),
    )
    pair_stats = {
        row.asset_a: row for row in pairs.compute_pair_statistics(aligned_df).collect()
    }
    assert pair_stats["line"].hedge_ratio == approx(2)
    assert pair_stats["short"].hedge_ratio is None
    assert (
        pair_stats["flat_hedge"].hedge_ratio
        is pair_stats["flat_hedge"].correlation
        is None
    )
    assert pair_stats["fading"].half_life == approx(math.log(2) / 0.1)
    assert pair_stats["growing"].half_life is None


def test_positions_never_reverse_directly_and_thresholds_are_exclusive():
    zscores = [None, 1.5, 1.6, 0.25, -2, 0.1, -1.6, None, 2, 0, 3]
    rows = [("A", "B", day(n), float(n), z) for n, z in enumerate(zscores)]
    spreads = frame(
        rows,
        "asset_a string, asset_b string, trade_date date, spread double, zscore double",
    )
    positions = pairs.with_positions(spreads)
    assert column(positions, "pair_position", DATE_KEY) == [
        0,
        0,
        -1,
        -1,
        -1,
        0,
        1,
        1,
        1,
        0,
        -1,
    ]
    trades = pairs.extract_trades(positions).select(
        "entry_date", "exit_date", "rows_held", "spread_gain"
    )
    assert sorted(trades.collect()) == [
        (day(2), day(5), 3, -3),
        (day(6), day(9), 3, 3),
        (day(10), None, 1, 0),
    ]


def test_rejects_exit_threshold_above_entry_threshold():
    with pytest.raises(ValueError):
        pairs.Thresholds(entry_z=1, exit_z=2)


def test_shared_hedge_joins_to_each_pair_without_duplicates():
    names = [f"A{n}" for n in range(100)]
    closes = [("hub", day(d), 1.0 + d) for d in range(3)] + [
        (name, day(d), 9.0) for name in names for d in (1, 2, 3)
    ]
    requests = [(name, "hub") for name in names] * 2 + [
        ("hub", "A0"),
        ("hub", "hub"),
        (None, "hub"),
        ("a0", "hub"),
    ]
    unique_pairs = pairs.distinct_pairs(
        frame(requests, "asset_a string, asset_b string")
    )
    expected = [(name, "hub", day(d), 9, 1 + d) for name in names for d in (1, 2)]
    expected += [("hub", "A0", day(d), 1 + d, 9) for d in (1, 2)]
    assert sorted(
        pairs.align_closes(frame(closes, CLOSES_SCHEMA), unique_pairs).collect()
    ) == sorted(expected)


def test_scan_returns_cointegrated_pairs_ordered_by_correlation():
    walks = [make_random_walk(seed, 500) for seed in range(4)]
    paths = {
        "drifting_1": walks[0],
        "drifting_2": walks[0] + np.linspace(-3, 3, 500) ** 2,
        "close_1": walks[1],
        "close_2": walks[1] + make_mean_reverting_series(11, 500, pull=0.15),
        "loose_1": walks[2],
        "loose_2": walks[2] + 3 * make_mean_reverting_series(12, 500, pull=0.9),
        "brief_1": walks[3][:3],
    }
    rows = [
        (name, weekday(500 - len(path) + n), close)
        for name, path in paths.items()
        for n, close in enumerate(path)
    ]
    closes = frame(rows, CLOSES_SCHEMA)
    candidates = (
        pairs.screen_and_test_pairs(closes, 9).orderBy("candidate_rank").collect()
    )
    assert [row.pvalue for row in candidates if row.asset_a == "brief_1"][:1] == [None]
    selected_pairs = pairs.scan_pairs(closes, count=2).collect()
    assert [row[:2] for row in selected_pairs] == [
        ("close_1", "close_2"),
        ("loose_1", "loose_2"),
    ]
    assert (
        selected_pairs[0].pvalue > selected_pairs[1].pvalue
        and selected_pairs[0].candidate_rank > 1
    )
