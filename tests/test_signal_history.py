import datetime

import numpy as np
import pytest

from panelspark.jobs.signal_history import SignalHistory
from panelspark.operators.versions import daily_revisions
from panelspark.operators.weights import BacktestConfig
from tests.support import INF, START_TIMESTAMP, Stopped, day, frame, fail_at_write

SCORES_SCHEMA = "seq bigint, asset string, trade_date date, alpha_signal double, received_at timestamp"


def score(
    seq: int, asset: str, trade_day: int, value: float | None, received_day: int
) -> tuple:
    return (
        seq,
        asset,
        day(trade_day),
        value,
        START_TIMESTAMP + datetime.timedelta(received_day),
    )


@pytest.fixture
def history(spark, tmp_path):
    return SignalHistory(spark, str(tmp_path / "history"))


def test_as_of_matches_replay_regardless_of_batch_order(history):
    rng = np.random.default_rng(0)
    draws = rng.integers(0, [3, 2, 4, 5], (90, 4)).tolist()
    values = [None, 0.0, 1.0, 2.0]
    scores = [
        score(seq, "ABC"[a], -40 * d, values[v], received_day)
        for seq, (a, d, v, received_day) in enumerate(draws)
    ]
    for batch_indices in np.array_split(rng.permutation(2 * len(scores)) // 2, 3):
        history.merge(frame([scores[i] for i in batch_indices], SCORES_SCHEMA))
    for as_of_day in range(-1, 5):
        expected = {
            row[1:3]: (*row[1:3], row[0], row[3])
            for row in scores
            if row[4].date() <= day(as_of_day)
        }
        assert sorted(history.as_of(day(as_of_day)).collect()) == sorted(
            expected.values()
        )
    assert sorted(history.as_of().collect()) == sorted(expected.values())
    assert {row.trade_date for row in history.as_of(since=day(-1)).collect()} == {
        day(0)
    }


def test_late_batch_removes_version_that_was_never_current(history, tmp_path):
    history.merge(
        frame(
            [
                score(1, "A", 0, 1.0, 0),
                score(2, "A", 0, 2.0, 3),
                score(9, "A", -40, 9.0, 0),
            ],
            SCORES_SCHEMA,
        )
    )
    old_partition_paths = set((tmp_path / "history" / "month=202311").iterdir())
    late_df = frame(
        [score(3, "A", 0, INF, 2), score(8, "A", -40, 8.0, 5)], SCORES_SCHEMA
    )
    with pytest.raises(Stopped), fail_at_write(1):
        history.merge(late_df)
    history.merge(late_df)
    versions_df = history.versions.read(since=day(0)).drop("asset", "trade_date")
    assert sorted(versions_df.collect()) == [
        (day(0), 1, 1.0, day(2)),
        (day(2), 3, None, None),
    ]

    paths_before = set(tmp_path.rglob("*"))
    history.merge(late_df)
    assert set(tmp_path.rglob("*")) == paths_before >= old_partition_paths


def test_daily_cutoff_is_6am_next_day(history):
    cutoff = START_TIMESTAMP + datetime.timedelta(hours=18)
    arrival_times = {
        "in time": cutoff - datetime.timedelta(microseconds=1),
        "late": cutoff,
        "never": None,
    }
    history.merge(frame([], SCORES_SCHEMA))
    history.merge(
        frame(
            [
                (1, asset, day(0), 1.0, received_at)
                for asset, received_at in arrival_times.items()
            ],
            SCORES_SCHEMA,
        )
    )
    assert dict(history.versions.read().select("asset", "known_from").collect()) == {
        "in time": day(0),
        "late": day(1),
    }


def test_late_correction_affects_only_restated_backtest(history):
    on_time_rows = [score(1, "rises", 0, -1.0, 0), score(2, "falls", 0, 1.0, 0)]
    history.merge(
        frame(
            [*on_time_rows, score(3, "rises", 0, 5.0, 2), score(4, "flat", 0, 3.0, 1)],
            SCORES_SCHEMA,
        )
    )
    assert daily_revisions(history.versions.read()).collect() == [
        (day(0), 3, 1, 1, 6.0, day(2))
    ]

    returns = [
        (asset, day(0), 0.2, value)
        for asset, value in {"rises": 0.1, "falls": -0.1, "flat": 0.0}.items()
    ]
    market_df = frame(
        returns,
        "asset string, trade_date date, ann_vol_21d double, fwd_return_1d double",
    )
    timeline_df = history.backtest(
        market_df, BacktestConfig(gross_leverage=1)
    ).timeline()
    gross_returns = dict(timeline_df.select("scenario", "gross_ret").collect())
    assert gross_returns == pytest.approx({"As_Known": -0.1, "Restated": 0.1})
