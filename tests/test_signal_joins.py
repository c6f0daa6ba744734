import pytest

from panelspark.operators.signals import join_signals
from tests.support import assert_same_rows, day, frame


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_by_asset_matches_default_join_without_reshuffling_features(how, capsys):
    join_keys = [
        ("A", day(0)),
        ("A", day(1)),
        ("A", day(2)),
        ("A", day(200)),
        ("A", None),
        ("B", day(0)),
        (None, day(0)),
    ]
    features_df = frame(
        [(1, *key, 9.0) for key in join_keys],
        "factor int, asset string, trade_date date, alpha_signal double",
    )
    signal_rows = [
        ("A", day(0), 1.0),
        ("A", day(0), 2.0),
        ("A", day(1), None),
        ("A", day(200), 3.0),
        ("A", None, 4.0),
    ]
    signals_df = frame(
        [*signal_rows, ("a", day(2), 5.0), (None, day(0), 6.0)],
        "asset string, date date, alpha_signal double",
    )
    joined_df = join_signals(
        features_df.repartition("asset"), signals_df, how=how, by_asset=True
    )
    joined_df.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
    assert_same_rows(joined_df, join_signals(features_df, signals_df, how=how))
