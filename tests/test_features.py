import numpy as np
import pandas as pd
import pytest
from pytest import approx

from panelspark.columns import OHLCV_COLUMNS, KEY_COLUMNS
from panelspark.functions import factors
from panelspark.functions.frames import with_columns
from panelspark.functions.rolling import RollingWindow, with_rolling_columns
from panelspark.functions.series import BY_ASSET
from panelspark.operators import features
from panelspark.operators.exponential import with_ema, with_macd
from panelspark.operators.features import FeatureConfig
from tests.support import (
    assert_same_rows,
    bars,
    column,
    day,
    frame,
    make_random_walk,
    weekday,
    make_weekday_bars,
)

SERIES_SCHEMA = "asset string, trade_date date, x double"


def panel(**closes):
    return bars(make_weekday_bars(closes)).select(*KEY_COLUMNS, *OHLCV_COLUMNS)


def test_pooled_rolling_statistics_match_numpy():
    values = 1e6 + make_random_walk(1, 400)
    values[100:180], values[200] = 1e6 + 0.1, np.nan
    df = frame(
        [("A", day(n), None if np.isnan(x) else x) for n, x in enumerate(values)],
        SERIES_SCHEMA,
    )
    windows = [RollingWindow("x", size) for size in (2, 13, 20, 63)]
    stat_exprs = {
        f"{name}_{w.rows}": getattr(w, name)
        for w in windows
        for name in ("mean", "deviation", "zscore")
    }
    result = (
        with_columns(with_rolling_columns(df, BY_ASSET, windows), **stat_exprs)
        .orderBy("trade_date")
        .toPandas()
    )
    for size in (window.rows for window in windows):
        numpy_windows = np.lib.stride_tricks.sliding_window_view(
            np.append([np.nan] * (size - 1), values), size
        )
        np.testing.assert_allclose(
            result[f"mean_{size}"], numpy_windows.mean(axis=1), rtol=1e-14
        )
        np.testing.assert_allclose(
            result[f"deviation_{size}"], numpy_windows.std(axis=1, ddof=1), atol=1e-9
        )
        assert result[f"deviation_{size}"][179] == result[f"zscore_{size}"][179] == 0


@pytest.mark.parametrize("span", [1, 2, 9, 200])
def test_ema_matches_pandas_across_blocks(span):
    closes = make_random_walk(span, 12_000)
    result = column(with_ema(panel(A=closes, B=[7]), "close_price", span), "ema")
    np.testing.assert_allclose(
        result, [*pd.Series(closes).ewm(span=span, adjust=False).mean(), 7], rtol=1e-12
    )


def test_macd_matches_pandas_when_spans_need_different_block_sizes():
    closes = pd.Series(make_random_walk(3, 2500))
    macd_line = (
        closes.ewm(span=2, adjust=False).mean()
        - closes.ewm(span=60, adjust=False).mean()
    )
    histogram = column(
        with_macd(panel(A=closes), fast=2, slow=60, signal=9), "macd_hist"
    )
    np.testing.assert_allclose(
        histogram, macd_line - macd_line.ewm(span=9, adjust=False).mean(), atol=1e-10
    )


def test_rsi_uses_simple_moving_averages_and_is_zero_for_constant_prices():
    result = features.with_factors(
        panel(A=[10, 12, 11], B=[5, 5, 5]), factors.relative_strength_index(2)
    )
    assert column(result, "rsi") == approx([None, None, 200 / 3, None, None, 0])


def test_returns_from_zero_close_are_null():
    result = features.with_factors(
        panel(A=[2, 0, 4, 5]),
        factors.trailing_returns([1]) + factors.forward_returns([1]),
    )
    assert column(result, "ret_1d") == [None, -1, None, 0.25]
    assert column(result, "fwd_return_1d") == [-1, None, 0.25, None]


def test_cross_sectional_scores_require_two_distinct_values():
    values_by_date = [[1.0, 2.0, 3.0, None], [0.1, 0.1, 0.1, 0.1]]
    df = frame(
        [
            (f"A{n}", day(d), x)
            for d, values in enumerate(values_by_date)
            for n, x in enumerate(values)
        ],
        SERIES_SCHEMA,
    )
    scores = column(
        features.with_cross_sectional_scores(df, {"z": "x"}),
        "z",
        ("trade_date", "asset"),
    )
    assert scores == approx([-1, 0, 1, *[None] * 5])


def test_feature_rows_require_one_year_lookback_and_one_week_label_horizon():
    prices = panel(
        A=make_random_walk(1, 258),
        B=make_random_walk(2, 258),
        C=make_random_walk(3, 255),
    )
    matrix = features.build_features(prices)
    assert len(matrix.columns) == 41
    assert sorted(matrix.select(*KEY_COLUMNS).collect()) == [
        ("A", weekday(252)),
        ("B", weekday(252)),
    ]
    latest = features.most_recent_features(prices).select(*KEY_COLUMNS, "age_days")
    assert sorted(latest.collect()) == [
        ("A", weekday(257), 0),
        ("B", weekday(257), 0),
        ("C", weekday(254), 5),
    ]


def test_window_longer_than_one_year_extends_warmup_period():
    config = FeatureConfig(
        momentum_windows=(2,), volatility_windows=(), volume_windows=(270,)
    )
    matrix = features.build_features(
        panel(A=make_random_walk(1, 275), B=make_random_walk(2, 275)), config
    )
    assert column(matrix, "trade_date") == [weekday(269)] * 2


def test_factors_have_no_lookahead_bias():
    prices = panel(
        A=make_random_walk(1, 900),
        B=make_random_walk(2, 900),
        C=make_random_walk(3, 900),
    )
    as_of_date = f"DATE '{weekday(800)}'"
    truncated_prices = prices.where(f"trade_date <= {as_of_date}")
    matrices = (
        features.build_features(df, labelled=False) for df in (truncated_prices, prices)
    )
    snapshots = (matrix.where(f"trade_date = {as_of_date}") for matrix in matrices)
    assert_same_rows(*snapshots, tolerance=1e-11)


@pytest.mark.parametrize(
    "settings",
    [{"rsi_period": 0}, {"volatility_windows": (1,)}, {"volume_windows": (2.5,)}],
)
def test_feature_config_rejects_invalid_windows(settings):
    with pytest.raises(ValueError):
        FeatureConfig(**settings)
