"""Deduplicate, smooth and blend alpha scores, and join them to features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelspark.columns import KEY_COLUMNS, SIGNAL_COLUMN
from panelspark.functions.frames import (
    can_broadcast,
    select_columns,
    quote_identifier,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.functions.scalars import finite_or_null
from panelspark.functions.series import BY_ASSET
from panelspark.operators.features import with_cross_sectional_scores

_DATE_BUCKET = "unix_date(trade_date) DIV 64"


def latest_signals(signals_df: DataFrame, column: str = SIGNAL_COLUMN) -> DataFrame:
    """Keep the score with the highest ``seq`` per asset and date, even if it is a NULL that retracts an earlier one."""
    return aggregate_by(
        signals_df,
        KEY_COLUMNS,
        seq="max(seq)",
        **{column: f"max_by({finite_or_null(quote_identifier(column))}, seq)"},
    )


def rolling_mean_expr(column: str, window: int) -> str:
    """Return SQL for the mean of the non-null scores in an asset's last ``window`` rows, allowing partial windows."""
    if window < 1:
        raise ValueError(f"The smoothing window must be at least 1 row, not {window}.")
    return (
        quote_identifier(column)
        if window == 1
        else BY_ASSET.trailing(f"avg({quote_identifier(column)})", window)
    )


def with_smoothed_signal(
    signals_df: DataFrame, window: int = 5, column: str = SIGNAL_COLUMN
) -> DataFrame:
    """Add ``<column>_smoothed``, a rolling mean that reduces noise and turnover. Expects one row per asset and date."""
    require_columns(signals_df, (*KEY_COLUMNS, column), "signal table")
    return with_columns(
        signals_df, **{f"{column}_smoothed": rolling_mean_expr(column, window)}
    )


def with_blended_signal(
    signals_df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add the mean of the signals' per-date z-scores. A signal that is missing or constant on a date counts as 0."""
    require_columns(signals_df, ("trade_date", *columns), "signal table")
    zscore_columns = {f"_score_{index}": column for index, column in enumerate(columns)}
    mean_expr = f"({' + '.join(f'coalesce({zscore}, 0D)' for zscore in zscore_columns)}) / {len(zscore_columns)}"
    return with_columns(
        with_cross_sectional_scores(signals_df, zscore_columns),
        **{output_column: mean_expr},
    ).drop(*zscore_columns)


def _join_by_asset(
    features_df: DataFrame, signals_df: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    """Join on asset, then look up each date in a map of scores. The map has two levels as Spark's lookups are linear."""
    if how not in ("inner", "left"):
        raise ValueError(f"A join by asset is 'inner' or 'left', not {how!r}.")
    bucketed_df = with_columns(
        signals_df.where("trade_date IS NOT NULL").repartition("asset"),
        _span=_DATE_BUCKET,
    )
    per_date_df = aggregate_by(
        bucketed_df,
        [*KEY_COLUMNS, "_span"],
        _scores=f"collect_list(struct({', '.join(map(quote_identifier, columns))}))",
    )
    per_bucket_df = aggregate_by(
        per_date_df,
        ["asset", "_span"],
        _days="map_from_entries(collect_list(struct(trade_date, _scores)))",
    )
    per_asset_df = aggregate_by(
        per_bucket_df,
        ["asset"],
        _spans="map_from_entries(collect_list(struct(_span, _days)))",
    )
    lookup_expr = f"try_element_at(try_element_at(_spans, {_DATE_BUCKET}), trade_date)"
    joined_df = features_df.join(per_asset_df.hint("merge"), "asset", how)
    feature_columns = map(quote_identifier, features_df.drop(*KEY_COLUMNS).columns)
    return joined_df.selectExpr(
        *KEY_COLUMNS,
        *feature_columns,
        f"{'inline_outer' if how == 'left' else 'inline'}({lookup_expr})",
    )


def prefilter_by_keys(features_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join features to ``keys_df`` on each key column that has few enough distinct values to broadcast.

    A later inner join of the two on asset and date gives the same result but shuffles fewer feature rows.
    """
    for key in KEY_COLUMNS:
        if can_broadcast((distinct_keys_df := keys_df.select(key).distinct()).count()):
            features_df = features_df.join(
                distinct_keys_df.hint("broadcast"), key, "left_semi"
            )
    return features_df


def _select_signal_columns(signals_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if "trade_date" not in signals_df.columns:
        signals_df = signals_df.withColumnRenamed("date", "trade_date")
    require_columns(signals_df, (*KEY_COLUMNS, *columns), "signal table")
    return select_columns(signals_df, *KEY_COLUMNS, *columns)


def join_signals(
    features_df: DataFrame,
    signals_df: DataFrame,
    columns: Sequence[str] = (SIGNAL_COLUMN,),
    how: str = "inner",
    by_asset: bool = False,
) -> DataFrame:
    """Join signal columns to features on asset and date, replacing columns of the same name.

    With ``how="left"``, unmatched feature rows are kept. The signal table's date column may be named ``date``.
    ``by_asset`` returns the same rows but avoids shuffling features that are already partitioned by asset, such as
    newly computed ones. It collects each asset's scores into one row, so deduplicate them first.
    """
    features_df = features_df.drop(*columns)
    signals_df = _select_signal_columns(signals_df, columns)
    return (
        _join_by_asset(features_df, signals_df, columns, how)
        if by_asset
        else features_df.join(signals_df, list(KEY_COLUMNS), how)
    )


def join_stored_signals(
    features_df: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Inner-join each signal column from its own table using :func:`join_signals`. A table may be read several times.

    Signals often cover only a subset of assets or dates, so features are prefiltered before the shuffle.
    """
    if not sources:
        return features_df
    signal_tables = {
        column: _select_signal_columns(signals_df, [column])
        for column, signals_df in sources.items()
    }
    joined_df = prefilter_by_keys(features_df, next(iter(signal_tables.values())))
    for column, signals_df in signal_tables.items():
        joined_df = join_signals(joined_df, signals_df, [column])
    return joined_df
