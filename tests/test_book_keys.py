from pytest import approx

from panelspark.operators import weights
from panelspark.operators.weights import BacktestConfig, build_portfolios
from tests.support import column, day, frame


def test_per_scenario_quantiles_use_single_integer_group_key(monkeypatch):
    rows = [
        (str(n), day(offset), float(n), 0.2)
        for n in range(10)
        for offset in (-30_000, 0)
    ]
    scores = frame(
        rows, "asset string, trade_date date, alpha_signal double, ann_vol_21d double"
    )
    original_exact_quantiles = weights.exact_quantiles
    key_types = []

    def exact_quantiles_spy(df, keys, *args):
        key_types.extend(dtype for _, dtype in df.select(*keys).dtypes)
        return original_exact_quantiles(df, keys, *args)

    monkeypatch.setattr(weights, "exact_quantiles", exact_quantiles_spy)
    weights_df = build_portfolios(
        scores, {"narrow": BacktestConfig(0.1), "broad": BacktestConfig(0.3)}
    ).weights()
    assert key_types == ["bigint"]
    expected_broad = [-0.25] * 3 + [0] * 4 + [0.25] * 3
    expected_narrow = [-0.75] + [0] * 8 + [0.75]
    assert column(weights_df, "weight", ("scenario", "trade_date", "asset")) == approx(
        2 * expected_broad + 2 * expected_narrow
    )
