from pytest import approx

from panelspark.operators.weights import BacktestConfig, build_portfolios
from tests.support import column, day, frame


def test_multi_scenario_weights_do_not_shuffle_by_asset(capsys):
    rows = [(asset, day(0), signal, 0.2) for asset, signal in zip("AB", (1.0, 2.0))]
    signals_df = frame(
        rows, "asset string, trade_date date, alpha_signal double, ann_vol_21d double"
    )
    weights_df = build_portfolios(
        signals_df,
        {"full": BacktestConfig(), "light": BacktestConfig(gross_leverage=1)},
    ).weights()
    weights_df.explain()
    assert "hashpartitioning(asset" not in capsys.readouterr().out
    assert column(weights_df, "weight", ("scenario", "asset")) == approx(
        [-0.75, 0.75, -0.5, 0.5]
    )
