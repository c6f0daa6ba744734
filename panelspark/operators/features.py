"""Build the model-ready feature matrix from a clean panel."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.columns import (
    OHLCV_COLUMNS,
    EPSILON,
    KEY_COLUMNS,
    TRADING_DAYS_PER_YEAR,
)
from panelspark.functions import factors
from panelspark.functions.aggregates import varies
from panelspark.functions.frames import (
    select_columns,
    quote_identifier,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.functions.rolling import with_rolling_columns
from panelspark.functions.series import BY_ASSET
from panelspark.operators.exponential import MACD_HISTOGRAM, with_macd

# Maps each cross-sectional z-score to the time-series factor it standardizes.
CROSS_SECTIONAL = {"cs_ret_1d_z": "ret_1d", "cs_vol_21d_z": "ann_vol_21d"}
CROSS_SECTIONAL_INPUTS = factors.trailing_returns(
    [1], prefixes=["ret"]
) + factors.volatility([21])
DAILY_MOMENTS = tuple(
    f"{moment}_of_{name}"
    for name in CROSS_SECTIONAL
    for moment in ("mean", "deviation")
)
MACD_FACTORS = ("macd", "macd_signal", "macd_hist")
LABELS = tuple(factors.forward_returns().columns)

# A representative subset of factors, for quick checks of redundancy and baseline performance.
REPRESENTATIVE_FACTORS = (
    "mom_5d",
    "mom_21d",
    "price_distance_20",
    "rsi",
    "macd_hist",
    "vol_z_20d",
)


@dataclass(frozen=True)
class FeatureConfig:
    """Window lengths and periods, in rows. Column names are derived from the window lists."""

    momentum_windows: tuple[int, ...] = (1, 3, 5, 10, 21, 63)
    volatility_windows: tuple[int, ...] = (5, 10, 21, 63)
    volume_windows: tuple[int, ...] = (5, 20)
    rsi_period: int = 14
    atr_period: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9

    def __post_init__(self):
        momentum, volatility, volume, *periods = astuple(self)
        if not all(
            isinstance(size, int) and size >= 1
            for size in (*momentum, *volatility, *volume, *periods)
        ):
            raise ValueError(f"Windows and periods must be positive integers: {self}")
        if 1 in volatility:
            raise ValueError("A volatility window needs at least two rows.")

    @property
    def macd_spans(self) -> tuple[int, int, int]:
        return self.macd_fast, self.macd_slow, self.macd_signal

    @property
    def window_days(self) -> int:
        """The lookback, in calendar days of clean bars, needed to cover the longest rolling window."""
        windows = (
            *self.momentum_windows,
            *self.volatility_windows,
            *self.volume_windows,
        )
        return 7 * (
            max(TRADING_DAYS_PER_YEAR, *windows, self.rsi_period, self.atr_period) // 5
            + 1
        )

    @property
    def families(self) -> dict[str, list[str]]:
        """All factor names, grouped by factor family."""
        return {
            "oscillators": ["rsi", *MACD_FACTORS],
            "volatility": [
                *factors.volatility(self.volatility_windows).columns,
                "atr",
                "intraday_range",
            ],
            "volume": [*factors.volume_deviation(self.volume_windows).columns],
            "momentum": [
                *(
                    factors.trailing_returns(self.momentum_windows)
                    + factors.long_momentum()
                ).columns
            ],
            "positional": [*factors.price_zscore().columns, "close_location"],
            "cross_sectional": [*CROSS_SECTIONAL],
        }

    @property
    def factor_columns(self) -> list[str]:
        """All factor names, in feature matrix column order."""
        configurable = factors.trailing_returns(
            self.momentum_windows
        ) + _configurable_rolling_factors(self)
        fixed = factors.price_zscore() + factors.bar_shape() + factors.long_momentum()
        return [*configurable.columns, *MACD_FACTORS, *fixed.columns, *CROSS_SECTIONAL]

    @property
    def implied_factors(self) -> dict[str, str]:
        """SQL expressions, keyed by name, for the factors that can be derived from other columns in the same row."""
        returns = (
            factors.trailing_returns(self.momentum_windows) + factors.long_momentum()
        )
        name_by_sql = {}
        aliases = {
            name: name_by_sql[sql]
            for name, sql in returns.columns.items()
            if name_by_sql.setdefault(sql, name) != name
        }
        return {**aliases, "macd_hist": MACD_HISTOGRAM, **factors.bar_shape().columns}

    @property
    def input_columns(self) -> list[str]:
        """Intermediate columns that some factors are derived from. They are much smaller on disk than those factors."""
        return [
            factors.NEARBY_CLOSES_COLUMN,
            *factors.mean_volumes(self.volume_windows).columns,
            *DAILY_MOMENTS,
        ]

    def implied_in(self, matrix: DataFrame) -> dict[str, str]:
        """Return :attr:`implied_factors`, plus the columns derivable from :attr:`input_columns` if all are present."""
        if not set(self.input_columns).issubset(matrix.columns):
            return self.implied_factors
        derived_exprs = self.implied_factors | factors.returns_from_nearby_closes(
            _returns(self)
        )
        derived_exprs |= factors.volume_deviation_from_means(self.volume_windows)
        for name, column in CROSS_SECTIONAL.items():
            if column in matrix.columns:
                derived_exprs[name] = _score(name, derived_exprs.get(column, column))
        return {
            name: derived_exprs[name]
            for name in matrix.columns
            if name in derived_exprs
        }


def _returns(config: FeatureConfig) -> factors.Factors:
    return (
        factors.trailing_returns(config.momentum_windows)
        + factors.long_momentum()
        + factors.forward_returns()
    )


def _configurable_rolling_factors(config: FeatureConfig) -> factors.Factors:
    return (
        factors.volatility(config.volatility_windows)
        + factors.volume_deviation(config.volume_windows)
        + factors.relative_strength_index(config.rsi_period)
        + factors.average_true_range(config.atr_period)
    )


def with_factors(panel: DataFrame, factor_set: factors.Factors) -> DataFrame:
    """Add the given factors to a clean panel. All factors share the same three passes over each asset."""
    rolling_df = with_rolling_columns(
        with_columns(panel, **factors.DAILY_CHANGE_EXPRS), BY_ASSET, factor_set.windows
    )
    return select_columns(
        with_columns(rolling_df, **factor_set.columns),
        *panel.columns,
        *factor_set.columns,
    )


def daily_moments(
    df: DataFrame, scores: Mapping[str, str] = CROSS_SECTIONAL
) -> DataFrame:
    """Compute each score input's daily mean and standard deviation (NULL with fewer than two distinct values)."""
    moment_exprs = {}
    for name, column in scores.items():
        value_expr = quote_identifier(column)
        moment_exprs[f"mean_of_{name}"] = f"avg({value_expr})"
        moment_exprs[f"deviation_of_{name}"] = (
            f"IF({varies(value_expr)}, stddev_samp({value_expr}), NULL)"
        )
    return aggregate_by(df, ["trade_date"], **moment_exprs)


def _score(name: str, value_expr: str) -> str:
    return f"({value_expr} - {quote_identifier(f'mean_of_{name}')}) / ({quote_identifier(f'deviation_of_{name}')} + {EPSILON})"


def standardize_with_moments(
    df: DataFrame,
    moments: DataFrame,
    scores: Mapping[str, str] = CROSS_SECTIONAL,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add z-scores using precomputed :func:`daily_moments`, which are broadcast as they have only one row per date."""
    zscore_exprs = {
        name: _score(name, quote_identifier(column)) for name, column in scores.items()
    }
    joined = with_columns(
        df.join(F.broadcast(moments), "trade_date", "left"), **zscore_exprs
    )
    return select_columns(joined, *df.columns, *scores, *carry)


def with_cross_sectional_scores(
    df: DataFrame,
    scores: Mapping[str, str] = CROSS_SECTIONAL,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Standardize columns across all assets on each date; NULL on dates with fewer than two distinct values.

    ``scores`` maps each output column to its input. A date can have any number of assets, so the moments are aggregated
    and joined back instead of partitioning the rows by date. Moment columns listed in ``carry`` are kept in the output.
    """
    return standardize_with_moments(df, daily_moments(df, scores), scores, carry)


def with_time_series_features(
    panel: DataFrame, config: FeatureConfig = FeatureConfig(), with_inputs: bool = False
) -> DataFrame:
    """Add the factors and labels that depend only on each asset's own history, and optionally their input columns."""
    require_columns(panel, (*KEY_COLUMNS, *OHLCV_COLUMNS), "clean panel")
    rolling_factors = (
        _configurable_rolling_factors(config)
        + factors.price_zscore()
        + CROSS_SECTIONAL_INPUTS
    )
    return_factors = _returns(config)
    if with_inputs:
        rolling_factors += factors.mean_volumes(config.volume_windows)
        return_factors += factors.nearby_closes(return_factors)
    # The MACD windows split the other factors into two codegen stages. A single stage would be too large for the JIT.
    macd_df = with_macd(with_factors(panel, rolling_factors), *config.macd_spans)
    return with_factors(macd_df, return_factors + factors.bar_shape())


def _null_check_factors(config: FeatureConfig) -> list[str]:
    """Return the factors sufficient to check a row for NULLs, so queries selecting few columns can prune the rest.

    MACD is never NULL on a clean panel, the longest volatility window covers the shorter ones, and the other rolling
    factors are NULL only during warm-up, which the one-year return covers unless their window is longer than a year.
    """
    if (
        max(*config.volume_windows, config.rsi_period, config.atr_period)
        > TRADING_DAYS_PER_YEAR
    ):
        return config.factor_columns
    required_factors = (
        factors.trailing_returns(config.momentum_windows, prefixes=["ret"])
        + factors.volatility(sorted(config.volatility_windows)[-1:])
        + factors.bar_shape()
        + factors.long_momentum()
    )
    return [*required_factors.columns, *CROSS_SECTIONAL]


def drop_incomplete_rows(
    features: DataFrame,
    config: FeatureConfig = FeatureConfig(),
    labelled: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select the feature matrix columns, then the ``carry`` columns, and drop rows with a NULL factor or label."""
    labels = LABELS if labelled else ()
    matrix = features.selectExpr(
        *KEY_COLUMNS, *OHLCV_COLUMNS, *config.factor_columns, *labels, *carry
    )
    return matrix.dropna(subset=[*_null_check_factors(config), *labels])


def build_features(
    panel: DataFrame,
    config: FeatureConfig = FeatureConfig(),
    labelled: bool = True,
    with_inputs: bool = False,
) -> DataFrame:
    """Return OHLCV values, factors and labels for every bar where all of them are non-NULL.

    Features are computed on the full panel before incomplete rows are dropped, so each asset loses its first 252 and
    last five bars, and bars whose high equals their low. ``labelled=False`` omits the labels and keeps the last bars.
    ``with_inputs`` adds :attr:`FeatureConfig.input_columns`, which can be stored instead of the columns they derive.
    """
    time_series_df = with_time_series_features(panel, config, with_inputs)
    scored = with_cross_sectional_scores(
        time_series_df, carry=DAILY_MOMENTS if with_inputs else ()
    )
    return drop_incomplete_rows(
        scored, config, labelled, config.input_columns if with_inputs else ()
    )


def most_recent_features(
    panel: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return each asset's latest complete factor row, with its age in days as of the panel's last date."""
    panel_end = panel.selectExpr("max(trade_date)").scalar()
    is_last = f"{BY_ASSET.lead('trade_date')} IS NULL"
    features = with_columns(
        build_features(panel, config, labelled=False), _is_last=is_last
    )
    latest = features.where("_is_last").withColumn(
        "age_days", F.datediff(panel_end, "trade_date")
    )
    return latest.selectExpr(
        *KEY_COLUMNS, "age_days", "close_price", *config.factor_columns
    )
