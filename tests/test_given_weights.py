from panelspark.operators.backtest import backtest_weights
from tests.support import column, day, frame


def test_holdings_are_shuffled_once_for_all_scenarios(capsys):
    rows = [("A", day(0), 1.0, 0.5, 0.25), ("A", day(1), 0.0, 1.0, 0.25)]
    holdings = frame(
        rows, "asset string, trade_date date, plain double, hedged double, r double"
    )
    ledger = backtest_weights(
        holdings, {"plain": "plain", "hedged": "hedged"}, "r", cost_bps=10
    ).ledger()
    ledger.explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(asset") == 1 and plan.index(
        "stack("
    ) < plan.index("hashpartitioning(asset")
    assert column(ledger, "turnover", ("scenario", "trade_date")) == [0, 0.25, 0, 0.5]
