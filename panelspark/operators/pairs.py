"""Analyze and trade the spreads of many asset pairs at once. ``asset_a`` is the dependent leg, ``asset_b`` its hedge."""

import datetime
import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelspark.columns import MIN_PAIR_DAYS, PAIR_COLUMNS, TRADING_DAYS_PER_YEAR
from panelspark.functions.aggregates import correlation
from panelspark.functions.frames import (
    select_columns,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.functions.rolling import RollingWindow, with_rolling_columns
from panelspark.functions.scalars import date, double, simple_return
from panelspark.functions.series import BY_PAIR
from panelspark.operators.calendar import filter_by_dates, trading_dates
from panelspark.operators.cointegration import cointegration_tests
from panelspark.operators.correlation import most_correlated_pairs, return_vectors
from panelspark.sources.scratch import materialize

ZSCORE_ROWS = 63

_PAIRS_PER_SLICE = 16
_CANDIDATES_PER_PAIR = 4


@dataclass(frozen=True)
class Thresholds:
    """Z-score thresholds: enter when flat and ``abs(zscore) > entry_z``; exit when ``abs(zscore) < exit_z``."""

    entry_z: float = 1.5
    exit_z: float = 0.25

    def __post_init__(self):
        if not 0 <= self.exit_z <= self.entry_z:
            raise ValueError(f"exit_z must lie between 0 and entry_z: {self}")


def distinct_pairs(requested_pairs: DataFrame) -> DataFrame:
    """Deduplicate ordered pairs, dropping self-pairs and pairs with a NULL asset."""
    return requested_pairs.where("asset_a != asset_b").select(*PAIR_COLUMNS).distinct()


def join_bars_to_pairs(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each bar to every pair that has its asset as a leg, adding the pair's columns and ``is_leg_a``.

    A common hedge asset can appear in most pairs, which skews the join. Its pairs are salted into slices and its bars
    are replicated to each slice, which limits the fan-out per task. ``bars`` may be a streaming DataFrame.
    """
    legs = pairs.selectExpr(
        "*", "stack(2, asset_a, true, asset_b, false) AS (asset, is_leg_a)"
    )
    slice_counts = aggregate_by(
        legs, ["asset"], _slices=f"int(ceil(count(*) / {_PAIRS_PER_SLICE}))"
    )
    salted_legs = with_columns(
        legs.join(slice_counts, "asset"), _slice="pmod(hash(asset_a, asset_b), _slices)"
    )
    replicated_bars = with_columns(
        bars.join(slice_counts, "asset"), _slice="explode(sequence(0, _slices - 1))"
    )
    joined = (
        replicated_bars.drop("_slices")
        .repartition("asset", "_slice")
        .join(salted_legs, ["asset", "_slice"])
    )
    return joined.drop("asset", "_slice", "_slices")


def align_closes(closes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``close_a`` and ``close_b`` for each distinct pair on the dates where both legs have a close.

    The result is partitioned by pair, so downstream windows and aggregations need no further shuffle.
    """
    require_columns(closes, ("asset", "trade_date", "close_price"), "table of closes")
    legs = join_bars_to_pairs(
        closes.select("asset", "trade_date", "close_price"), pairs.select(*PAIR_COLUMNS)
    )
    return aggregate_by(
        legs.repartition(*PAIR_COLUMNS),
        [*PAIR_COLUMNS, "trade_date"],
        close_a="max(close_price) FILTER (WHERE is_leg_a)",
        close_b="max(close_price) FILTER (WHERE NOT is_leg_a)",
    ).where("close_a IS NOT NULL AND close_b IS NOT NULL")


def with_spread(aligned: DataFrame, zscore_window: int = ZSCORE_ROWS) -> DataFrame:
    """Add the ``hedge_ratio``, the hedged ``spread`` and its rolling ``zscore``.

    The ratio is the least-squares slope over the pair's full history, so it introduces look-ahead bias.
    """
    slope = BY_PAIR.whole("regr_slope(close_a, close_b)")
    hedged = with_columns(
        aligned,
        hedge_ratio=f"IF({BY_PAIR.whole('count(*)')} >= {MIN_PAIR_DAYS}, {slope}, NULL)",
    )
    return with_hedged_spread(hedged, zscore_window)


def with_hedged_spread(
    hedged: DataFrame, zscore_window: int = ZSCORE_ROWS
) -> DataFrame:
    """Add the ``spread`` and its rolling ``zscore`` to aligned closes that have a ``hedge_ratio``."""
    spreads = with_columns(hedged, spread="close_a - hedge_ratio * close_b")
    window = RollingWindow("spread", zscore_window)
    scored = with_columns(
        with_rolling_columns(spreads, BY_PAIR, [window]), zscore=window.zscore
    )
    return select_columns(scored, *spreads.columns, "zscore")


def compute_pair_statistics(aligned: DataFrame) -> DataFrame:
    """Compute each pair's common date count, return correlation, hedge ratio and mean-reversion half-life in rows."""
    daily_changes = with_columns(
        with_spread(aligned),
        return_a=simple_return("close_a", BY_PAIR.lag("close_a")),
        return_b=simple_return("close_b", BY_PAIR.lag("close_b")),
        previous_spread=BY_PAIR.lag("spread"),
    )
    reversion_slope = "regr_slope(spread - previous_spread, previous_spread)"
    return aggregate_by(
        daily_changes,
        PAIR_COLUMNS,
        day_count="count(*)",
        correlation=correlation("return_a", "return_b"),
        hedge_ratio="max(hedge_ratio)",
        half_life=f"IF({reversion_slope} < 0, -ln(2) / {reversion_slope}, NULL)",
    )


def analyze_pairs(closes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return :func:`compute_pair_statistics` and the cointegration ``pvalue`` for distinct pairs with common dates."""
    aligned = align_closes(closes, pairs)
    return compute_pair_statistics(aligned).join(
        cointegration_tests(aligned).select(*PAIR_COLUMNS, "pvalue"), list(PAIR_COLUMNS)
    )


def _with_positions(spreads: DataFrame, rules: Mapping[str, Thresholds]) -> DataFrame:
    """Add one position column per rule. An entry signal applies only if it is the first signal or follows an exit."""
    signal_exprs = {}
    transition_exprs = {}
    position_exprs = {}
    for name, rule in rules.items():
        signal_col = f"_signal_{name}"
        transition_col = f"_move_{name}"
        is_exit = f"abs(zscore) < {double(rule.exit_z)}"
        is_entry = f"abs(zscore) > {double(rule.entry_z)}"
        signal_exprs[signal_col] = (
            f"CASE WHEN {is_exit} THEN 0 WHEN {is_entry} THEN -int(signum(zscore)) END"
        )
        transition_exprs[transition_col] = (
            f"IF({signal_col} = 0 OR coalesce({BY_PAIR.previous_known(signal_col)}, 0) = 0, {signal_col}, NULL)"
        )
        position_exprs[name] = (
            f"coalesce({BY_PAIR.running(f'last({transition_col}, true)')}, 0)"
        )
    filled = with_columns(
        spreads, zscore=f"coalesce({BY_PAIR.running('last(zscore, true)')}, 0D)"
    )
    return with_columns(
        with_columns(with_columns(filled, **signal_exprs), **transition_exprs),
        **position_exprs,
    ).drop(*signal_exprs, *transition_exprs)


def with_positions(
    spreads: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add ``pair_position``, the state after each row: -1 short the spread, 1 long, 0 flat. It never reverses directly.

    A NULL ``zscore`` is forward-filled, or set to 0 if there is no earlier value.
    """
    return _with_positions(spreads, {"pair_position": thresholds})


def extract_trades(positions: DataFrame) -> DataFrame:
    """Return one row per holding period, with its P&L in price units. Open trades are marked at the last spread."""
    flagged = with_columns(
        positions, was_held=f"coalesce({BY_PAIR.lag('pair_position')}, 0) != 0"
    )
    entry_date_expr = BY_PAIR.running(
        "max(IF(pair_position != 0 AND NOT was_held, trade_date, NULL))"
    )
    trades = aggregate_by(
        with_columns(flagged, entry_date=entry_date_expr).where(
            "pair_position != 0 OR was_held"
        ),
        [*PAIR_COLUMNS, "entry_date"],
        exit_date="max(trade_date) FILTER (WHERE pair_position = 0)",
        direction="min_by(pair_position, trade_date)",
        rows_held="count_if(pair_position != 0)",
        entry_spread="min_by(spread, trade_date)",
        exit_spread="max_by(spread, trade_date)",
    )
    return with_columns(trades, spread_gain="direction * (exit_spread - entry_spread)")


def sweep_thresholds(
    spreads: DataFrame, entries: Sequence[float], exits: Sequence[float]
) -> DataFrame:
    """Compute the trade count, rows held and P&L of every hedged pair for each combination of thresholds.

    Combinations are evaluated as columns and unpivoted after aggregation, so they need no extra shuffle or sort.
    """
    combinations = dict.fromkeys(itertools.product(entries, exits))
    rules = {
        f"_position_{index}": Thresholds(*combination)
        for index, combination in enumerate(combinations)
    }
    hedged = spreads.where("spread IS NOT NULL").select(
        *PAIR_COLUMNS, "trade_date", "spread", "zscore"
    )
    daily_positions = with_columns(
        _with_positions(hedged, rules),
        **{f"_held{name}": f"coalesce({BY_PAIR.lag(name)}, 0)" for name in rules},
        change=f"coalesce(spread - {BY_PAIR.lag('spread')}, 0D)",
    )
    agg_exprs, stack_args = {}, []
    for name, rule in rules.items():
        rule_aggs = {
            f"_trades{name}": f"count_if({name} != 0 AND _held{name} = 0)",
            f"_rows{name}": f"count_if({name} != 0)",
            f"_gain{name}": f"sum(_held{name} * change)",
        }
        agg_exprs |= rule_aggs
        stack_args += [double(rule.entry_z), double(rule.exit_z), *rule_aggs]
    unpivot_expr = f"stack({len(rules)}, {', '.join(stack_args)}) AS (entry_z, exit_z, trade_count, rows_held, spread_gain)"
    return aggregate_by(daily_positions, PAIR_COLUMNS, **agg_exprs).selectExpr(
        *PAIR_COLUMNS, unpivot_expr
    )


def screen_and_test_pairs(
    closes: DataFrame, count: int, lookback: int | None = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Select the top ``count`` pairs by recent correlation (``candidate_rank``) and analyze their full history."""
    screened = most_correlated_pairs(return_vectors(closes, lookback), count)
    candidates = materialize(
        screened.selectExpr(*PAIR_COLUMNS, "pair_rank AS candidate_rank"),
        "pair-candidates",
    )
    analyzed = candidates.join(analyze_pairs(closes, candidates), list(PAIR_COLUMNS))
    return analyzed.select(
        *PAIR_COLUMNS,
        "candidate_rank",
        "day_count",
        "correlation",
        "pvalue",
        "hedge_ratio",
        "half_life",
    )


def scan_pairs(
    closes: DataFrame,
    count: int = 5,
    max_pvalue: float = 0.05,
    lookback: int | None = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Return up to ``count`` cointegrated pairs, ordered by correlation, from four times as many candidates."""
    tested = screen_and_test_pairs(closes, _CANDIDATES_PER_PAIR * count, lookback)
    return (
        tested.where(f"pvalue < {double(max_pvalue)}")
        .orderBy("candidate_rank")
        .limit(count)
    )


def pair_signals(
    closes: DataFrame, pairs: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute daily spreads, z-scores and positions from closes for a table of distinct pairs."""
    return with_positions(with_spread(align_closes(closes, pairs)), thresholds)


def filter_continuously_listed(
    closes: DataFrame, lookback: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Filter a materialized table of closes to the assets with a close on each of its last ``lookback`` dates."""
    recent_dates = trading_dates(closes)[-lookback:]
    listed_assets = aggregate_by(
        filter_by_dates(closes, recent_dates), ["asset"], days="count(*)"
    ).where(f"days = {len(recent_dates)}")
    return closes.join(listed_assets, "asset", "left_semi")


def trade_out_of_sample(
    closes: DataFrame,
    pairs: DataFrame,
    formation_end: datetime.date | None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Trade pairs at their given ``hedge_ratio``, starting flat after ``formation_end``, without look-ahead.

    Earlier closes only warm up the z-score. ``spread_gain`` is the P&L of the previous row's position, before costs.
    """
    spreads = with_hedged_spread(
        align_closes(closes, pairs).join(pairs, list(PAIR_COLUMNS))
    )
    positions = with_positions(
        spreads.where(f"trade_date > {date(formation_end)}"), thresholds
    )
    pnl_expr = f"{BY_PAIR.lag('pair_position')} * (spread - {BY_PAIR.lag('spread')})"
    return with_columns(positions, spread_gain=f"coalesce({pnl_expr}, 0D)")
