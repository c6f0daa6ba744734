"""Build dollar-neutral long/short portfolios from scores, for multiple scenarios at once.

On each rebalance date the top and bottom tails of the signal are sized by inverse risk, centred and scaled. A date may
have any number of assets, so its rows are never collected into one partition. Instead, aggregations compute summary
statistics for each *book* (one portfolio on one rebalance date): two quantile cutoffs, a mean and a scale. Each weight
is then derived from the asset's row and its book's statistics. Tables with one row per date are always broadcast; those
with one row per portfolio and date are broadcast only if their row count is small enough.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.columns import KEY_COLUMNS, SIGNAL_COLUMN
from panelspark.functions.aggregates import varies
from panelspark.functions.frames import (
    GroupSizes,
    broadcast_if_small,
    compute_group_sizes,
    select_columns,
    quote_identifier,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.functions.scalars import double, finite_or_null, text, week_end
from panelspark.functions.series import SeriesWindow
from panelspark.operators.calendar import weekly_rebalance_dates
from panelspark.operators.quantiles import exact_quantiles
from panelspark.sources.scratch import materialize

BASIS_POINTS = 10_000

# Added to an asset's risk before inverting it, to cap the position size when risk is near zero.
RISK_FLOOR = 1e-6

# Target number of rows, across all scenarios, that one task sorts for accounting (about 150 MB).
_SCENARIO_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class BacktestConfig:
    """Portfolio construction and trading cost settings. ``rebalance_frequency`` is ``D`` (daily) or ``W`` (weekly)."""

    top_quantile: float = 0.2
    gross_leverage: float = 1.5
    cost_bps: float = 10.0
    rebalance_frequency: str = "D"
    signal_column: str = SIGNAL_COLUMN
    return_column: str = "fwd_return_1d"
    risk_column: str = "ann_vol_21d"

    def __post_init__(self):
        if not 0 <= self.top_quantile <= 1:
            raise ValueError(
                f"top_quantile must lie between 0 and 1, not at {self.top_quantile}."
            )
        if not 0 <= self.gross_leverage < math.inf or not math.isfinite(self.cost_bps):
            raise ValueError(
                "gross_leverage and cost_bps must be finite, and gross_leverage must not be negative."
            )
        if self.rebalance_frequency not in ("D", "W"):
            raise ValueError(
                f"rebalance_frequency must be 'D' or 'W', not {self.rebalance_frequency!r}."
            )

    @property
    def is_weekly(self) -> bool:
        return self.rebalance_frequency == "W"

    def on(self, signal_column: str) -> "BacktestConfig":
        """Return a copy of this config with a different signal column."""
        return replace(self, signal_column=signal_column)


def _side_expr(signal: str) -> str:
    """Return SQL for the side: -1 short, 1 long, else 0. Overlapping tails go short; constant-score dates get 0."""
    return f"CASE WHEN NOT varies THEN 0 WHEN {signal} <= short_cut THEN -1 WHEN {signal} >= long_cut THEN 1 ELSE 0 END"


def with_sides(
    scores_df: DataFrame,
    signal: str = SIGNAL_COLUMN,
    top_quantile: float = 0.2,
    rank_error: float | None = None,
) -> DataFrame:
    """Add each date's ``short_cut`` and ``long_cut`` quantile cutoffs, and each row's resulting ``side``.

    Cutoffs are exact by default. Pass a relative ``rank_error`` to approximate them in a single pass.
    """
    require_columns(scores_df, ("trade_date", signal), "signal table")
    fractions = {
        "short_cut": double(top_quantile),
        "long_cut": double(1 - top_quantile),
    }
    if rank_error is None:
        scores_df = materialize(scores_df, "scores")
        cutoffs_df = exact_quantiles(scores_df, ["trade_date"], signal, fractions)
    else:
        percentiles_expr = f"percentile_approx({quote_identifier(signal)}, array({', '.join(fractions.values())}), {round(1 / rank_error)})"
        cutoff_exprs = {
            name: f"{percentiles_expr}[{index}]" for index, name in enumerate(fractions)
        }
        cutoffs_df = aggregate_by(
            scores_df,
            ["trade_date"],
            **cutoff_exprs,
            varies=varies(quote_identifier(signal)),
        )
    with_side_df = with_columns(
        scores_df.join(F.broadcast(cutoffs_df), "trade_date"),
        side=_side_expr(quote_identifier(signal)),
    )
    return select_columns(with_side_df, *scores_df.columns, *fractions, "side")


def returns_by_side(with_side_df: DataFrame, return_column: str) -> DataFrame:
    """Compute equal-weighted long, middle and short returns per date, to evaluate the signal before position sizing."""
    mean_exprs = {
        f"{bucket}_return": f"avg({quote_identifier(return_column)}) FILTER (WHERE side = {side})"
        for bucket, side in (("long", 1), ("middle", 0), ("short", -1))
    }
    return with_columns(
        aggregate_by(with_side_df, ["trade_date"], **mean_exprs),
        long_short_return="long_return - short_return",
    )


def _with_sizes(rows: DataFrame) -> DataFrame:
    """Add ``side`` and the uncentred ``size``, which is NULL for a selected asset with NULL or non-positive risk."""
    with_side_df = with_columns(rows, side=_side_expr("signal"))
    return with_columns(
        with_side_df,
        size=f"CASE WHEN side = 0 THEN 0D WHEN risk > 0 THEN side / (risk + {RISK_FLOOR}) END",
    )


def _per_variant_expr(choices: Sequence[str], variant_expr: str = "_variant") -> str:
    """Return a CASE expression that indexes ``choices`` by ``variant_expr``, or the choice itself if all are equal."""
    indexes_by_choice = {
        sql: [str(index) for index, choice in enumerate(choices) if choice == sql]
        for sql in choices
    }
    when_clauses = [
        f"WHEN {variant_expr} IN ({', '.join(indexes)}) THEN {sql}"
        for sql, indexes in indexes_by_choice.items()
    ][1:]
    return (
        f"CASE {' '.join(when_clauses)} ELSE {choices[0]} END"
        if when_clauses
        else choices[0]
    )


def _explode_scenarios(
    input_df: DataFrame, scenarios: Mapping[str, BacktestConfig], by: Sequence[str]
) -> DataFrame:
    """Explode each input row into one row per scenario, with the scenario's columns and settings under common names.

    ``book`` is an integer key that encodes both the scenario and the period. Spark sorts, groups and joins on a single
    integer much faster than on a string and a date.
    """
    variants = [
        {
            "scenario": text(name),
            "signal": quote_identifier(config.signal_column),
            "risk": quote_identifier(config.risk_column),
            "next_return": (
                quote_identifier(config.return_column)
                if config.return_column in input_df.columns
                else "double(NULL)"
            ),
            "gross_leverage": double(config.gross_leverage),
            "cost_rate": double(config.cost_bps / BASIS_POINTS),
            "is_weekly": str(config.is_weekly),
            "period": week_end("trade_date") if config.is_weekly else "trade_date",
        }
        for name, config in scenarios.items()
    ]
    field_exprs = (
        f"{_per_variant_expr([variant[field] for variant in variants])} AS {field}"
        for field in variants[0]
    )
    variant_expr = (
        f"explode(sequence(0, {len(variants) - 1}))" if len(variants) > 1 else "0"
    )
    exploded_df = with_columns(input_df, _variant=variant_expr).selectExpr(
        *by, *KEY_COLUMNS, "_variant", *field_exprs
    )
    return with_columns(
        exploded_df, book=f"{len(variants)}L * unix_date(date(period)) + _variant"
    ).drop("_variant")


def repartition_by_asset(input_df: DataFrame, scenario_count: int) -> DataFrame:
    """Repartition by asset, allowing for the later scenario explode, as Spark sizes tasks by shuffle size alone."""
    partition_count = math.ceil(
        input_df.count() * scenario_count / _SCENARIO_ROWS_PER_TASK
    )
    is_large = partition_count > input_df.sparkSession.sparkContext.defaultParallelism
    return (
        input_df.repartition(partition_count, "asset")
        if is_large
        else input_df.repartition("asset")
    )


def _filter_rebalance_rows(
    rows: DataFrame, input_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    week_starts_df = weekly_rebalance_dates(input_df, by).selectExpr(
        *by, "trade_date", "true AS starts_week"
    )
    flagged_df = rows.join(F.broadcast(week_starts_df), [*by, "trade_date"], "left")
    return flagged_df.where("starts_week OR NOT is_weekly")


def _join_books_and_size(
    rows: DataFrame, books: DataFrame, join_keys: Sequence[str], book_count: int
) -> DataFrame:
    return _with_sizes(
        rows.join(
            broadcast_if_small(books, book_count * len(books.columns)), list(join_keys)
        )
    )


def _compute_book_stats(
    rows: DataFrame,
    configs: Collection[BacktestConfig],
    by: Sequence[str],
    group_sizes: GroupSizes,
) -> DataFrame:
    """Materialise one row of statistics per portfolio and rebalance date. Each aggregation keeps the earlier results.

    The mean size normally lies between the short and the long sizes, in which case the sum of absolute deviations can
    be derived from per-side sums. Only dates on which an outlier pulls the mean outside that range need another pass.
    """
    book_keys = [*by, "book"]
    variant_expr = f"pmod(book, {len(configs)})"
    tail_fraction = _per_variant_expr(
        [double(config.top_quantile) for config in configs], variant_expr
    )
    cutoffs_df = exact_quantiles(
        rows,
        book_keys,
        "signal",
        {"short_cut": tail_fraction, "long_cut": f"1 - {tail_fraction}"},
        group_sizes,
    )
    mean_size = f"IF({varies('size')}, avg(size), NULL)"
    is_skewed = f"{mean_size} > min(IF(size > 0, size, NULL)) OR {mean_size} < max(IF(size < 0, size, NULL))"
    abs_deviation_sum = f"sum(abs(size)) - {mean_size} * sum(signum(size)) + abs({mean_size}) * count_if(size = 0)"
    stats_df = aggregate_by(
        _join_books_and_size(rows, cutoffs_df, book_keys, group_sizes.groups),
        book_keys,
        **{name: f"max({name})" for name in cutoffs_df.drop(*book_keys).columns},
        rebalance_date="max(trade_date)",
        mean_size=mean_size,
        scale=f"try_divide(max(gross_leverage), {abs_deviation_sum})",
        is_lopsided=f"coalesce({is_skewed}, false)",
    )
    schedule_df = with_adjacent_rebalances(
        with_columns(stats_df, _variant=variant_expr), [*by, "_variant"]
    )
    books = materialize(schedule_df.drop("_variant"), "books")
    if not (skewed_books_df := books.where("is_lopsided").drop("scale")).isEmpty():
        positions_df = _join_books_and_size(
            rows, skewed_books_df, book_keys, group_sizes.groups
        )
        rescaled_df = aggregate_by(
            positions_df,
            skewed_books_df.columns,
            scale="max(gross_leverage) / sum(abs(size - mean_size))",
        )
        books = materialize(
            books.where("NOT is_lopsided").unionByName(rescaled_df), "books"
        )
    return books.drop("is_lopsided")


def with_adjacent_rebalances(schedule_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``previous_rebalance`` and ``next_rebalance``. Expects one row per portfolio and ``rebalance_date``."""
    window = SeriesWindow(tuple(keys), "rebalance_date")
    return with_columns(
        schedule_df,
        previous_rebalance=window.lag("rebalance_date"),
        next_rebalance=window.lead("rebalance_date"),
    )


@dataclass(frozen=True)
class Portfolios:
    """Portfolios identified by ``keys``.

    ``rows`` has each portfolio's input rows with their ``next_return``, ``cost_rate``, the effective
    ``rebalance_date``, its ``previous_rebalance`` and ``next_rebalance``, and on rebalance dates the ``target`` weight.
    ``held_dates`` maps each portfolio and date to its ``period``; it is None if every date is a rebalance date.
    If ``rows`` is repartitioned for accounting, ``unshuffled`` has the same rows for queries that can skip the shuffle.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    held_dates: DataFrame | None = None
    unshuffled: DataFrame | None = None

    def targets(self) -> DataFrame:
        """Return the rows on rebalance dates, with their target ``weight``."""
        rows = self.rows if self.unshuffled is None else self.unshuffled
        return rows.where("trade_date = rebalance_date").withColumnRenamed(
            "target", "weight"
        )

    def weights(self) -> DataFrame:
        """Return the weights held on each date, carrying forward all targets of the latest rebalance without drift."""
        holdings_df = self.targets()
        if self.held_dates is not None:
            holdings_df = holdings_df.drop("trade_date").join(
                self.held_dates, [*self.keys, "period"]
            )
        return holdings_df.select(*self.keys, *KEY_COLUMNS, "rebalance_date", "weight")


def build_portfolios(
    scores_df: DataFrame,
    scenarios: Mapping[str, BacktestConfig],
    by: Sequence[str] = (),
) -> Portfolios:
    """Build one portfolio per named scenario from rows that are unique per asset and date.

    ``by`` lists low-cardinality grouping columns, such as ``split_name``; each group gets its own portfolios.
    """
    if not scenarios:
        raise ValueError("A run needs at least one scenario.")
    configs = scenarios.values()
    required_columns = [
        name
        for config in configs
        for name in (config.signal_column, config.risk_column)
    ]
    require_columns(
        scores_df, (*by, *KEY_COLUMNS, *required_columns), "portfolio input"
    )
    numeric_columns = dict.fromkeys(
        [
            *required_columns,
            *(c.return_column for c in configs if c.return_column in scores_df.columns),
        ]
    )
    finite_exprs = (
        f"{finite_or_null(f'double({quote_identifier(name)})')} AS {quote_identifier(name)}"
        for name in numeric_columns
    )
    input_df = materialize(
        scores_df.selectExpr(*by, *KEY_COLUMNS, *finite_exprs), "portfolio-input"
    )

    keys = ("scenario", *by)
    rows = _explode_scenarios(input_df, scenarios, by)
    any_weekly = any(config.is_weekly for config in configs)
    rebalance_df = _filter_rebalance_rows(rows, input_df, by) if any_weekly else rows
    group_sizes = compute_group_sizes(rebalance_df, [*by, "book"])
    books = _compute_book_stats(rebalance_df, configs, by, group_sizes)

    held_dates_df = rows.select(*keys, "period", "trade_date").distinct()
    held_dates_df = (
        broadcast_if_small(
            held_dates_df, 7 * group_sizes.groups * len(held_dates_df.columns)
        )
        if any_weekly
        else None
    )

    def with_target_weights(df: DataFrame) -> DataFrame:
        target_expr = "IF(trade_date = rebalance_date, coalesce((size - mean_size) * scale, 0D), NULL)"
        return with_columns(
            _join_books_and_size(df, books, [*by, "book"], group_sizes.groups).drop(
                "book"
            ),
            target=target_expr,
        )

    if len(scenarios) == 1:
        return Portfolios(with_target_weights(rows), keys, held_dates_df)
    # Accounting windows are partitioned by asset. Repartition before the explode so that each row is shuffled only once.
    repartitioned_df = _explode_scenarios(
        repartition_by_asset(input_df, len(scenarios)), scenarios, by
    )
    return Portfolios(
        with_target_weights(repartitioned_df),
        keys,
        held_dates_df,
        with_target_weights(rows),
    )


def exposures(portfolios: Portfolios) -> DataFrame:
    """Summarise each rebalance from :func:`build_portfolios`: asset count and exposure by side, and largest position.

    Centring gives every unselected asset the same small weight; ``middle_exposure`` is the sum of these weights.
    """
    return aggregate_by(
        portfolios.targets(),
        [*portfolios.keys, "trade_date"],
        asset_count="count(*)",
        long_count="count_if(side = 1)",
        short_count="count_if(side = -1)",
        unsized_count="count_if(size IS NULL)",
        long_exposure="sum(greatest(weight, 0D))",
        short_exposure="sum(least(weight, 0D))",
        middle_exposure="sum(IF(side = 0, weight, 0D))",
        max_abs_weight="max(abs(weight))",
    )
