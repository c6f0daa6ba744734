"""Tests of the built-in queries against hand-calculated results on small tables."""

import numpy as np
import pytest
from pytest import approx

from panelspark.jobs.research import ArtifactPaths
from panelspark.operators import pairs, profiling, sweeps
from panelspark.plans import features, modeling, portfolios, prices, signals
from panelspark.sources.stores import Store
from panelspark.sources.tables import SCHEMAS
from tests.support import START_TIMESTAMP, make_bar, column, frame, weekday

DATE_KEY = ("trade_date",)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write the test tables and return their directory.

    On day n, asset A has close = 10 + n, low = close - 1, high = close + n + 2 and volume = 10 * (n + 1).
    Assets S0 to S4 have signals 1 to 5 on day 0 and 5 to 1 on day 1. S0 has twice the volatility of S4.
    """
    data_dir = tmp_path_factory.mktemp("tables")
    bars = [
        (
            n,
            "A",
            weekday(n),
            10.0 + n,
            12.0 + 2 * n,
            9.0 + n,
            10.0 + n,
            10.0 * (n + 1),
            START_TIMESTAMP,
        )
        for n in range(20)
    ]
    bars += [
        make_bar(100 + n, asset, weekday(0), 5.0)
        for n, asset in enumerate(("a", "B10", "B9", "É", "0"))
    ]
    bars += [make_bar(200, "0", weekday(1), 9.0)]
    volatilities = [0.5, 0.2, 0.2, 0.2, 0.25]
    returns = [[-0.02, 0.01, 0.0, 0.02, 0.04], [0.04, 0.03, 0.0, -0.03, -0.08]]
    portfolio_inputs = [
        (f"S{n}", weekday(d), [n + 1.0, 5.0 - n][d], volatilities[n], returns[d][n])
        for n in range(5)
        for d in (0, 1)
    ]
    factors = [
        ("A", weekday(n), value, 0.0)
        for n, value in enumerate([1.0, None, 4.0, 50.0, 60.0])
    ]
    frame(bars, SCHEMAS["price_bars"]).write.parquet(f"{data_dir}/price_bars.parquet")
    frame(portfolio_inputs, SCHEMAS["portfolio_inputs"]).write.parquet(
        f"{data_dir}/portfolio_inputs.parquet"
    )
    labelled_df = frame(
        factors, "asset string, trade_date date, factor_1 double, fwd_return_5d double"
    )
    labelled_df.write.parquet(f"{data_dir}/labelled_factors.parquet")
    return str(data_dir)


def get_last_row_for_asset_a(df) -> dict:
    return df.where(f"asset = 'A' AND trade_date = '{weekday(19)}'").first().asDict()


def test_volume_deviation(spark, tables):
    row = get_last_row_for_asset_a(features.volume_deviation(spark, tables))
    assert (row["vol_z_5d"], row["vol_z_20d"]) == approx((200 / 180 - 1, 200 / 105 - 1))


def test_true_range_includes_gaps_and_atr_uses_14_bar_window(spark, tables):
    rows = (
        features.atr(spark, tables)
        .where("asset IN ('0', 'A')")
        .orderBy("asset", "trade_date")
        .collect()
    )
    assert [row.true_range for row in rows] == [2, 5, *range(3, 23)]
    assert [row.atr for row in rows[2:]] == approx(
        [None] * 13 + [9.5 + n for n in range(7)]
    )


def test_bar_shape(spark, tables):
    row = get_last_row_for_asset_a(features.bar_shape(spark, tables))
    assert (row["close_location"], row["intraday_range"]) == approx(
        (1 / 22 - 0.5, 50 / 28 - 1)
    )


def test_previews_sort_assets_by_code_point(spark, tables):
    head = prices.panel_head(spark, tables).orderBy("row_no").collect()
    assert [(row.asset, row.close_price) for row in head] == [
        ("0", 5),
        ("0", 9),
        ("A", 10),
        ("A", 11),
        ("A", 12),
    ]
    assert column(prices.sample_asset_paths(spark, tables), "asset") == ["0"] * 2 + [
        "A"
    ] * 20 + ["B10", "B9"]


def test_wide_close_writes_asset_labels(spark, tables, tmp_path):
    closes = column(prices.wide_close(spark, tables, str(tmp_path)), "closes", DATE_KEY)
    assets = column(Store(spark, str(tmp_path)).read(), "asset", ("position",))
    assert list(zip(assets, closes[1])) == [
        ("0", 9),
        ("A", 11),
        ("B10", None),
        ("B9", None),
        ("a", None),
        ("É", None),
    ]


def test_standardized_factors_writes_scaling_statistics(spark, tables, tmp_path):
    scaled_df = modeling.standardized_factors(spark, tables, str(tmp_path))
    assert column(scaled_df, "factor_1")[:3] == approx([-(1.5**0.5), 0, 1.5**0.5])
    assert ArtifactPaths(spark, str(tmp_path)).scaling.read().collect() == [
        ("factor_1", 2.5, 2.5, approx(1.5**0.5))
    ]


def test_bucket_returns(spark, tables):
    first_row = portfolios.bucket_returns(spark, tables).orderBy("trade_date").first()
    assert first_row[1:] == approx((0.04, 0.01, -0.02, 0.06))


def test_daily_rank_ic(spark, tables):
    rows = signals.daily_rank_ic(spark, tables).orderBy("trade_date").collect()
    assert [row[1:] for row in rows] == [approx((5, 0.9, 0.9)), approx((5, 1, 0.95))]


def test_exposures(spark, tables):
    """Raw weights (-2, 0, 0, 0, 4) are centred on their mean of 0.4 and scaled to (-1/2, -1/12, -1/12, -1/12, 3/4)."""
    first_row = (
        portfolios.exposure_diagnostics(spark, tables).orderBy("trade_date").first()
    )
    assert first_row[1:] == approx((5, 1, 1, 0, 0.75, -0.75, -0.25, 0.75), abs=1e-5)


def test_attribution(spark, tables):
    """Each weight flips sign on the second day, so twice its size is traded. Costs apply to half the traded amount."""
    attribution_by_asset = {
        row.asset: row[1:]
        for row in portfolios.asset_attribution(spark, tables).collect()
    }
    assert attribution_by_asset["S0"] == approx(
        (1, 1, 0.01 + 0.02, 0.0005, 0.0295), abs=1e-6
    )
    assert attribution_by_asset["S4"] == approx(
        (1, 1, 0.03 + 0.06, 0.00075, 0.08925), abs=1e-6
    )


def test_backtest_timeline_writes_weights_and_metrics(spark, tables, tmp_path):
    timeline_df = portfolios.backtest_timeline(spark, tables, str(tmp_path))
    artifacts = ArtifactPaths(spark, str(tmp_path))
    assert column(timeline_df, "portfolio_ret", DATE_KEY) == approx(
        [0.0375, 0.08 - 0.0015], abs=1e-6
    )
    assert column(artifacts.weights.read().where("asset = 'S4'"), "weight") == approx(
        [0.75, -0.75]
    )
    assert artifacts.metrics.read().first().total_return == approx(
        1.0375 * 1.0785 - 1, abs=1e-6
    )


def test_feature_summary():
    features_df = frame(
        [(1.0, 7.0), (2.0, 7.0), (6.0, 7.0)], "spread double, flat double"
    )
    assert profiling.describe_highest_variance_columns(
        features_df, features_df.columns, 1
    ).collect() == [("spread", 1, 3, approx(7**0.5), 1, 6)]


def test_signal_sweep_handles_many_factors_and_goes_long_high_values():
    factor_columns = [f"factor_{n}" for n in range(65)]
    signs = np.array([(-1.0) ** n for n in range(65)])
    rows = [
        ("A", weekday(0), 0.2, 0.04, *signs.tolist()),
        ("B", weekday(0), 0.2, 0.0, *(-signs).tolist()),
    ]
    schema = "asset string, trade_date date, ann_vol_21d double, fwd_return_1d double, "
    result_df = sweeps.sweep_signals(
        frame(rows, schema + ", ".join(f"{name} double" for name in factor_columns)),
        factor_columns,
    )
    assert dict(result_df.select("feature", "total_return").collect()) == approx(
        dict(zip(factor_columns, 0.03 * signs))
    )


def test_threshold_sweep():
    """With entry threshold 1, the spread is shorted at 12 and covered at 4 or 1, then bought at -22 and still held at -10."""
    rows = [
        ("A", "B", weekday(n), 10 * z, z)
        for n, z in enumerate([0, 1.2, 2.5, 0.4, 0.1, -2.2, -1.0])
    ]
    spreads_df = frame(
        rows,
        "asset_a string, asset_b string, trade_date date, spread double, zscore double",
    )
    results = sorted(
        row[2:]
        for row in pairs.sweep_thresholds(spreads_df, (1.0, 2.0), (0.25, 0.5)).collect()
    )
    assert results == [
        (1, 0.25, 2, 5, 23),
        (1, 0.5, 2, 4, 20),
        (2, 0.25, 2, 4, 36),
        (2, 0.5, 2, 3, 33),
    ]
