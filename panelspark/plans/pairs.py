"""Queries that screen all assets by correlation, and analyse and backtest the pairs in ``pair_watchlist``."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import KEY_COLUMNS, PAIR_COLUMNS
from panelspark.functions.frames import with_columns
from panelspark.functions.scalars import date, is_weekday
from panelspark.operators import clusters, correlation, pairs
from panelspark.operators.calendar import split_bounds
from panelspark.operators.cleaning import fill_panel, first_bars
from panelspark.operators.cointegration import cointegration_tests
from panelspark.plans.prices import clean_panel
from panelspark.sources.scratch import materialize, scratch_path
from panelspark.sources.stores import Store
from panelspark.sources.tables import read_table


def _materialize_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        clean_panel(spark, data_dir).select(*KEY_COLUMNS, "close_price"), "closes"
    )


def _last_year_return_vectors(
    spark: SparkSession, data_dir: str
) -> correlation.ReturnVectors:
    return correlation.return_vectors(_materialize_closes(spark, data_dir))


def _read_watchlist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.distinct_pairs(read_table(spark, data_dir, "pair_watchlist"))


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 pairs with the highest return correlation over the last year."""
    return correlation.most_correlated_pairs(_last_year_return_vectors(spark, data_dir))


def full_history_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 pairs with the highest return correlation over the full history."""
    return correlation.most_correlated_pairs(
        correlation.return_vectors(_materialize_closes(spark, data_dir), lookback=None)
    )


def correlation_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's five nearest neighbours by return correlation over the last year."""
    return correlation.nearest_peers(_last_year_return_vectors(spark, data_dir))


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with a correlation of at least 0.9 without an all-pairs comparison. A few pairs may be missed."""
    return correlation.similar_pairs(_last_year_return_vectors(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into connected components, where a correlation of at least 0.7 links two assets."""
    closes_df = _materialize_closes(spark, data_dir)
    return clusters.assign_clusters(
        closes_df, clusters.correlated_clusters(correlation.return_vectors(closes_df))
    )


def disjoint_pair_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select highly correlated pairs such that each asset appears in at most one pair."""
    return clusters.disjoint_pairs(_last_year_return_vectors(spark, data_dir))


def pair_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean close prices of both legs of each watchlist pair."""
    return pairs.align_closes(
        clean_panel(spark, data_dir), _read_watchlist_pairs(spark, data_dir)
    )


def pair_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation, hedge ratio and half-life of each watchlist pair, keeping pairs that have no data."""
    stats_df = pairs.compute_pair_statistics(pair_closes(spark, data_dir))
    return (
        _read_watchlist_pairs(spark, data_dir)
        .join(stats_df, list(PAIR_COLUMNS), "left")
        .fillna({"day_count": 0})
    )


def engle_granger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Engle-Granger cointegration test on each watchlist pair."""
    return cointegration_tests(pair_closes(spark, data_dir))


def spread_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist pair's hedged spread and its 63-day z-score."""
    return pairs.with_spread(pair_closes(spark, data_dir)).select(
        *PAIR_COLUMNS, "trade_date", "spread", "zscore"
    )


def pair_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily position (long, short or flat) in each watchlist pair's spread."""
    return pairs.with_positions(spread_zscore(spark, data_dir))


def pair_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trade in a watchlist pair's spread, with its holding period and P&L."""
    return pairs.extract_trades(pair_positions(spark, data_dir))


def pair_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each watchlist pair over a grid of three entry and two exit thresholds."""
    return pairs.sweep_thresholds(
        spread_zscore(spark, data_dir), entries=(1.0, 1.5, 2.0), exits=(0.25, 0.5)
    )


def out_of_sample_pairs(
    spark: SparkSession,
    data_dir: str,
    formation_share: float = 0.6,
    pair_count: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Select pairs and hedge ratios in the formation period, write them to ``output``, and trade them on later dates.

    Trading uses only observed closes, because an interpolated close would leak the next one (look-ahead bias).
    """
    bars_df = materialize(
        first_bars(read_table(spark, data_dir, "price_bars")), "first-bars"
    )
    weekday_bars_df = bars_df.where(is_weekday("trade_date"))
    bounds = split_bounds(weekday_bars_df, formation_share, 0)
    formation_df = materialize(
        fill_panel(bounds.train(bars_df)).select(*KEY_COLUMNS, "close_price"),
        "formation-closes",
    )
    pair_store = Store(
        spark, output or scratch_path(spark, "chosen-pairs"), PAIR_COLUMNS
    )
    pair_store.replace(
        pairs.scan_pairs(
            materialize(
                pairs.filter_continuously_listed(formation_df), "listed-closes"
            ),
            pair_count,
        )
    )

    positions_df = pairs.trade_out_of_sample(
        weekday_bars_df, pair_store.read(), bounds.train_end
    )
    selection_columns = ("candidate_rank", "pvalue", "hedge_ratio")
    trading_columns = ("spread", "zscore", "pair_position", "spread_gain")
    result_df = with_columns(positions_df, formation_end=date(bounds.train_end))
    return result_df.select(
        *PAIR_COLUMNS,
        "trade_date",
        "formation_end",
        *selection_columns,
        *trading_columns
    )
