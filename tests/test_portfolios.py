import pytest
from pytest import approx

from panelspark.operators import overlay, performance, sweeps
from panelspark.operators.backtest import backtest_weights, run_backtest
from panelspark.operators.calendar import weekly_rebalance_dates
from panelspark.operators.signals import (
    join_signals,
    latest_signals,
    with_smoothed_signal,
)
from panelspark.operators.weights import BacktestConfig, with_sides
from panelspark.sources.tables import SCHEMAS
from tests.support import INF, NAN, column, day, frame, weekday

SCORES_SCHEMA = "asset string, trade_date date, alpha_signal double, ann_vol_21d double, fwd_return_1d double"
SIGNALS_SCHEMA = "asset string, trade_date date, alpha_signal double"
DATE_KEY = ("trade_date",)
WEEKLY_CONFIGS = {"Weekly": BacktestConfig(rebalance_frequency="W")}


def make_single_date_scores(signals, vols=None):
    vols = vols or [0.2] * len(signals)
    return frame(
        [
            (f"A{n}", day(0), s, vol, 0.0)
            for n, (s, vol) in enumerate(zip(signals, vols))
        ],
        SCORES_SCHEMA,
    )


def test_short_side_takes_precedence_when_quantile_cutoffs_are_equal():
    assert column(
        with_sides(make_single_date_scores([1, 2, 2, 2, 2, 2, 3, None])), "side"
    ) == [-1] * 6 + [1, 0]


def test_demeaning_assigns_nonzero_weights_to_neutral_assets():
    weights = run_backtest(
        make_single_date_scores([1, 2, 3, 4, 5], [0.5, 0.2, 0.2, 0.2, 0.25])
    ).weights()
    assert column(weights, "weight") == approx(
        [-0.5, -1 / 12, -1 / 12, -1 / 12, 0.75], abs=1e-5
    )


@pytest.mark.parametrize(
    "signals, risks, expected",
    [
        ([1, NAN, 3], [0.0, None, 0.2], [0, -0.75, 0.75]),
        ([2, 2, None], None, [0, 0, 0]),
        ([1, 1, 1, 5], [0.3, 0.3, 0.3, -1.0], [0, 0, 0, 0]),
    ],
    ids=["unusable risk", "equal signals", "equal sizes"],
)
def test_weights_on_degenerate_dates(signals, risks, expected):
    assert column(
        run_backtest(make_single_date_scores(signals, risks)).weights(), "weight"
    ) == approx(expected)


def test_rebalance_weeks_run_from_tuesday_to_monday():
    dates = frame([(weekday(n),) for n in (*range(8), 17)], "trade_date date")
    assert column(weekly_rebalance_dates(dates), "trade_date", DATE_KEY) == [
        day(0),
        day(1),
        day(8),
        day(23),
    ]


def test_turnover_includes_exits_and_benchmark_includes_missing_assets():
    rows = [("A", day(0), 2, 0.2, 0.03), ("B", day(0), 1, 0.2, 0.06)]
    rows += [("A", day(1), 1, 0.2, None), ("C", day(1), 2, 0.2, 0.12)]
    timeline = (
        run_backtest(frame(rows, SCORES_SCHEMA))
        .timeline()
        .orderBy("trade_date")
        .toPandas()
    )
    assert timeline.turnover.tolist() == approx([0, 1.5])
    assert timeline.portfolio_ret.tolist() == approx([-0.0225, 0.09 - 0.0015])
    assert timeline.benchmark_ret.tolist() == approx([0.03, 0.04])


def test_weekly_portfolio_holds_all_positions_until_next_rebalance():
    tuesday = [("A", day(1), 2, 0.2, 0.0), ("vanishes", day(1), 1, 0.2, 0.0)]
    wednesday = [
        ("A", day(2), 1, 0.2, 0.1),
        ("late", day(2), 2, 0.2, 0.2),
        ("never held", day(2), 3, 0.2, 9.0),
    ]
    next_tuesday = [("A", day(8), 2, 0.2, 0.0), ("late", day(8), 1, 0.2, 0.0)]
    backtest = run_backtest(
        frame(tuesday + wednesday + next_tuesday, SCORES_SCHEMA), WEEKLY_CONFIGS
    )
    holdings = backtest.weights().where(f"trade_date = '{day(2)}'")
    assert {row.asset: row.weight for row in holdings.collect()} == approx(
        {"A": 0.75, "vanishes": -0.75}
    )
    midweek = backtest.timeline().where(f"trade_date = '{day(2)}'").first()
    assert (midweek.gross_ret, midweek.turnover, midweek.benchmark_ret) == approx(
        (0.075, 0, 0.1)
    )
    weight_changes = {
        row.asset: row.weight_change for row in backtest.trades().collect()
    }
    assert weight_changes == approx({"A": 0, "vanishes": 0.75, "late": -0.75})


def test_drawdown_starts_at_first_equity_value_and_handles_total_loss():
    series = {1: [-0.1, 0.1, None, -0.2], 2: [-1.0, 0.5], 3: [0.1, 0.1, 0.1]}
    rows = [
        (key, day(n), value, None)
        for key, values in series.items()
        for n, value in enumerate(values)
    ]
    returns = frame(
        rows, "id int, trade_date date, portfolio_ret double, benchmark_ret double"
    )
    curves = performance.with_curves(returns, ["id"])
    assert column(curves, "drawdown", ("id", "trade_date")) == approx(
        [0, 0, None, -0.2, None, None, 0, 0, 0]
    )
    losing, total_loss, constant = sorted(
        performance.summarize_performance(curves, ["id"], risk_free_rate=2.52).collect()
    )
    assert (losing.day_count, losing.total_return, losing.avg_turnover) == approx(
        (3, -0.208, None)
    )
    assert losing.sharpe == approx((-0.2 / 3 - 0.01) / (0.07 / 3) ** 0.5 * 252**0.5)
    assert (total_loss.total_return, total_loss.max_drawdown, constant.sharpe) == (
        -1,
        None,
        None,
    )


def test_sweep_skips_and_logs_invalid_configs(caplog, monkeypatch):
    monkeypatch.setattr(sweeps, "_CONFIGS_PER_RUN", 2)
    valid_configs = [
        (1, None, None, None, None, None),
        (2, 0.2, 1.5, 10.0, "w", 1),
        (3, 0.2, 3.0, 0.0, "D", 4),
    ]
    invalid_configs = [
        (4, NAN, 1.0, 1.0, "D", 1),
        (5, 0.2, -1.0, 1.0, "D", 1),
        (6, 0.2, 1.0, INF, "D", 1),
    ]
    scores = frame(
        [("A", day(0), 2, 0.2, 0.04), ("B", day(0), 1, 0.2, 0.0)], SCORES_SCHEMA
    )
    result = sweeps.sweep_configs(
        scores, frame(valid_configs + invalid_configs, SCHEMAS["backtest_configs"])
    )
    assert {row.config_id: row.total_return for row in result.collect()} == approx(
        {1: 0.03, 2: 0.03, 3: 0.06}
    )
    assert "config 5: gross_leverage is negative" in caplog.text
    assert sweeps.sweep_configs(
        scores, frame(invalid_configs, SCHEMAS["backtest_configs"])
    ).isEmpty()


@pytest.mark.parametrize(
    "settings",
    [{"top_quantile": 20}, {"rebalance_frequency": "M"}, {"gross_leverage": NAN}],
)
def test_backtest_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        BacktestConfig(**settings)


def test_retracted_score_counts_toward_smoothing_window_size():
    updates = [
        (1, "A", day(0), 1.0),
        (2, "A", day(1), 9.0),
        (3, "A", day(1), NAN),
        (4, "A", day(9), 3.0),
    ] * 2
    smoothed = with_smoothed_signal(
        latest_signals(frame(updates, f"seq bigint, {SIGNALS_SCHEMA}")), window=2
    )
    assert column(smoothed, "alpha_signal_smoothed") == [1, 1, 3]


def test_join_replaces_existing_signals_and_raises_on_missing_column():
    signals = frame(
        [("A0", day(0), 7.0), ("a1", day(0), 8.0)],
        SIGNALS_SCHEMA.replace("trade_date", "date"),
    )
    assert column(
        join_signals(make_single_date_scores([1, 2]), signals, how="left"),
        "alpha_signal",
    ) == [7, None]
    with pytest.raises(ValueError, match="alpha_signal_smoothed"):
        join_signals(
            make_single_date_scores([1, 2]), signals, ["alpha_signal_smoothed"]
        )


def test_overlay_allocates_by_inverse_half_life_and_sizes_legs_by_hedge_ratio():
    half_lives = [("A", "B", 5.0), ("C", "D", 15.0), ("E", "F", None)]
    pairs = frame(half_lives, "asset_a string, asset_b string, half_life double")
    allocations = overlay.allocate_by_half_life(pairs)
    assert column(allocations, "capital_share", ("asset_a",)) == approx([0.75, 0.25])

    positions = frame(
        [("A", "B", day(0), 60.0, 20.0, 2.0, -1), ("C", "D", day(0), 9.0, 9.0, 1.0, 0)],
        "asset_a string, asset_b string, trade_date date, close_a double, close_b double, hedge_ratio double, "
        "pair_position int",
    )
    base_weights = frame(
        [("A", day(0), 1.0), ("Z", day(0), -1.0)],
        "asset string, trade_date date, weight double",
    )
    weights = overlay.overlay_weights(
        base_weights, positions, allocations, overlay_share=0.2, gross_leverage=2
    )
    assert column(weights, "weight") == approx([0.8 - 0.18, 0.12, -0.8])
    neutral_weights = overlay.overlay_weights(
        base_weights, positions, allocations, 0.2, 2, dollar_neutral=True
    )
    assert column(neutral_weights, "overlay_weight") == approx([-0.15, 0.15, 0])

    holdings = weights.selectExpr("*", "IF(asset = 'A', 0.1D, 0D) AS r")
    metrics = backtest_weights(
        holdings, {"base": "base_weight", "both": "weight"}, "r", cost_bps=10
    ).metrics()
    assert column(metrics, "total_return", ("scenario",)) == approx([0.1, 0.062])
