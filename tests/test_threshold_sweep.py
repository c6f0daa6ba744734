from panelspark.operators.pairs import sweep_thresholds
from tests.support import day, frame


def test_threshold_sweep_does_not_explode_spreads_before_window(capsys):
    zscores = [None, 1.2, 2.5, 0.4, 0.1, -3.0, None]
    rows = [("A", "B", day(n), float(2**n), zscore) for n, zscore in enumerate(zscores)]
    spreads_df = frame(
        rows,
        "asset_a string, asset_b string, trade_date date, spread double, zscore double",
    )
    result_df = sweep_thresholds(spreads_df, entries=(1.0, 2.0), exits=(0.25, 0.5))
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan[plan.index("Window") :]
    assert sorted(result_df.drop("asset_a", "asset_b").collect()) == [
        (1.0, 0.25, 2, 5, 18.0),
        (1.0, 0.5, 2, 4, 26.0),
        (2.0, 0.25, 2, 4, 20.0),
        (2.0, 0.5, 2, 3, 28.0),
    ]
