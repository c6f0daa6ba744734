import math

from pytest import approx

from panelspark.operators.drift import population_stability
from tests.support import day, frame


def test_population_stability_computes_bin_counts_without_explode(capsys):
    train_df = frame(
        [(day(0), value) for value in (1.0, 2.0, 3.0, 4.0)], "trade_date date, x double"
    )
    current_df = frame(
        [(day(31), value) for value in (0.0, 2.0, 2 + 1e-12, 9.0)],
        "trade_date date, x double",
    )
    drift_df = population_stability(train_df, current_df, ["x"], bins=2)
    drift_df.explain()
    assert "explode" not in capsys.readouterr().out
    assert drift_df.collect() == [
        ("x", day(31), 4, approx(0.2 * math.log(0.7 / 0.3)), 0.5)
    ]
