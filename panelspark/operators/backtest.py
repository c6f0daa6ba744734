"""Portfolio accounting: returns, turnover, costs, benchmark and equity curves.

All results are derived from one *ledger*, which requires a single shuffle by portfolio and asset. The benchmark is
equal-weighted across every asset the portfolio ever assigned a weight to, and a missing asset has a zero return. The
initial portfolio incurs no transaction costs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.columns import KEY_COLUMNS, SMOOTHED_SIGNAL_COLUMN
from panelspark.functions.frames import (
    quote_identifier,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.functions.scalars import double, text
from panelspark.functions.series import SeriesWindow
from panelspark.operators.performance import summarize_performance, with_curves
from panelspark.operators.weights import (
    BASIS_POINTS,
    BacktestConfig,
    Portfolios,
    build_portfolios,
    repartition_by_asset,
    with_adjacent_rebalances,
)

BASELINE = {"Daily": BacktestConfig()}
REBALANCING_SCENARIOS = {
    **BASELINE,
    "Weekly": BacktestConfig(rebalance_frequency="W"),
    "Weekly_Smoothed": BacktestConfig(
        rebalance_frequency="W", signal_column=SMOOTHED_SIGNAL_COLUMN
    ),
}


def compound_daily_returns(daily_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add net and benchmark returns, equity curves and drawdown to the output of :meth:`Backtest.day_totals`."""
    returns = with_columns(
        daily_totals,
        portfolio_ret="gross_ret - cost",
        benchmark_ret="universe_ret / universe_size",
    )
    return with_curves(returns, keys).drop("peak_equity")


@dataclass(frozen=True)
class Backtest:
    """Results of a backtest run. All are evaluated lazily and reuse the same precomputed portfolios."""

    portfolios: Portfolios

    @property
    def keys(self) -> tuple[str, ...]:
        return self.portfolios.keys

    def weights(self) -> DataFrame:
        """Return the weights held on each date."""
        return self.portfolios.weights()

    def ledger(self) -> DataFrame:
        """Return each input row with its ``weight``, previous ``old_weight``, gross return, turnover and cost.

        If a held asset is missing on a rebalance date, an exit row is added to close the position.
        """
        asset_window = SeriesWindow(("asset", *self.keys))
        target_date_expr = "IF(trade_date = rebalance_date, trade_date, NULL)"
        targets_df = with_columns(
            self.portfolios.rows,
            last_target=asset_window.previous_known("target"),
            last_targeted_on=asset_window.previous_known(target_date_expr),
            next_targeted_on=asset_window.next_known(target_date_expr),
        )
        needs_exit = "target IS NOT NULL AND next_rebalance IS NOT NULL AND NOT next_targeted_on <=> next_rebalance"
        entries = with_columns(
            targets_df,
            held="coalesce(target, IF(last_targeted_on = rebalance_date, last_target, 0D))",
            replaced="IF(last_targeted_on = previous_rebalance, last_target, 0D)",
            rebalances="target IS NOT NULL AND previous_rebalance IS NOT NULL",
            is_exit=f"explode(IF({needs_exit}, array(false, true), array(false)))",
        ).selectExpr(
            *self.keys,
            "asset",
            "IF(is_exit, next_rebalance, trade_date) AS trade_date",
            "IF(is_exit OR target IS NULL, NULL, side) AS side",
            "IF(is_exit, 0D, held) AS weight",
            "IF(rebalances AND NOT is_exit, replaced, held) AS old_weight",
            "IF(is_exit, 0D, coalesce(next_return, 0D)) AS next_return",
            "is_exit OR rebalances AS is_trade",
            "target IS NOT NULL OR coalesce(last_targeted_on, next_targeted_on) IS NOT NULL AS in_universe",
            "NOT is_exit AND target IS NOT NULL AND last_targeted_on IS NULL AS joins_universe",
            "cost_rate",
        )
        turnover = "abs(weight - old_weight) / 2"
        cost = f"{turnover} * cost_rate"
        return with_columns(
            entries, gross_ret="weight * next_return", turnover=turnover, cost=cost
        )

    def day_totals(self) -> DataFrame:
        """Aggregate the ledger by portfolio and date, and add the size of the portfolio's full asset universe."""
        daily_totals = aggregate_by(
            self.ledger(),
            [*self.keys, "trade_date"],
            gross_ret="sum(gross_ret)",
            turnover="sum(turnover)",
            cost="sum(cost)",
            universe_ret="sum(IF(in_universe, next_return, 0D))",
            newcomers="count_if(joins_universe)",
        )
        return with_columns(
            daily_totals, universe_size=SeriesWindow(self.keys).whole("sum(newcomers)")
        ).drop("newcomers")

    def timeline(self) -> DataFrame:
        """Return gross and net returns, turnover, equity curves and drawdown per portfolio and date."""
        return compound_daily_returns(self.day_totals(), self.keys).drop(
            "universe_ret", "universe_size"
        )

    def metrics(self, risk_free_rate: float = 0.0) -> DataFrame:
        """Return one row of performance metrics per portfolio."""
        return summarize_performance(self.timeline(), self.keys, risk_free_rate)

    def trades(self) -> DataFrame:
        """Return the weight changes for every rebalance after the first, including entries and exits."""
        trades_df = self.ledger().where("is_trade")
        return trades_df.selectExpr(
            *self.keys,
            "trade_date AS rebalance_date",
            "asset",
            "old_weight",
            "weight AS new_weight",
            "weight - old_weight AS weight_change",
            "cost",
        )

    def attribution(self) -> DataFrame:
        """Return long and short selection counts and the uncompounded return and cost per portfolio and asset."""
        return aggregate_by(
            self.ledger(),
            [*self.keys, "asset"],
            long_days="count_if(side = 1)",
            short_days="count_if(side = -1)",
            gross_contribution="sum(gross_ret)",
            cost_contribution="sum(cost)",
            net_contribution="sum(gross_ret) - sum(cost)",
        )


def run_backtest(
    scores: DataFrame,
    scenarios: Mapping[str, BacktestConfig] = BASELINE,
    by: Sequence[str] = (),
) -> Backtest:
    """Backtest all scenarios in one run. ``scores`` must have signal, risk and forward return columns."""
    require_columns(
        scores,
        (config.return_column for config in scenarios.values()),
        "portfolio input",
    )
    return Backtest(build_portfolios(scores, scenarios, by))


def backtest_weights(
    holdings: DataFrame,
    weight_columns: Mapping[str, str],
    return_column: str,
    cost_bps: float,
) -> Backtest:
    """Backtest precomputed daily weights. ``weight_columns`` maps each scenario name to its weight column."""
    require_columns(
        holdings,
        (*KEY_COLUMNS, return_column, *weight_columns.values()),
        "table of holdings",
    )
    stack_args = ", ".join(
        f"{text(name)}, coalesce({quote_identifier(column)}, 0D)"
        for name, column in weight_columns.items()
    )
    # The ledger uses per-asset windows. Repartition before unpivoting to shuffle each row once, not once per scenario.
    partitioned_df = (
        repartition_by_asset(holdings, len(weight_columns))
        if len(weight_columns) > 1
        else holdings
    )
    targets_df = partitioned_df.selectExpr(
        *KEY_COLUMNS,
        "trade_date AS rebalance_date",
        f"{quote_identifier(return_column)} AS next_return",
        f"{double(cost_bps / BASIS_POINTS)} AS cost_rate",
        f"stack({len(weight_columns)}, {stack_args}) AS (scenario, target)",
    )
    # The schedule has one row per date, so it is small enough to broadcast.
    schedule = with_adjacent_rebalances(
        holdings.selectExpr("trade_date AS rebalance_date").distinct(), []
    )
    scheduled_df = with_columns(
        targets_df.join(F.broadcast(schedule), "rebalance_date"),
        side="int(signum(target))",
    )
    return Backtest(Portfolios(scheduled_df, ("scenario",)))
