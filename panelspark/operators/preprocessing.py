"""Feature selection, median imputation and standardisation, fitted on training rows only."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import NumericType

from panelspark.columns import (
    OHLCV_COLUMNS,
    KEY_COLUMNS,
    LABEL_PREFIX,
    SIGNAL_COLUMN,
    SMOOTHED_SIGNAL_COLUMN,
)
from panelspark.functions.aggregates import varies
from panelspark.functions.frames import quote_identifier, create_local_df, with_columns
from panelspark.functions.scalars import INFINITY, double, finite_or_null
from panelspark.operators.column_ranks import values_at_ranks

# Whole-stage codegen supports up to 100 aggregation buffer fields, and each feature's moments use eight.
_FEATURES_PER_PASS = 8


def infer_feature_columns(df: DataFrame, target: str = "fwd_return_5d") -> list[str]:
    """Return the numeric columns except keys, OHLCV values, existing signals and labels (which leak future data)."""
    excluded = {
        *KEY_COLUMNS,
        *OHLCV_COLUMNS,
        SIGNAL_COLUMN,
        SMOOTHED_SIGNAL_COLUMN,
        target,
    }
    numeric_columns = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [
        name
        for name in numeric_columns
        if name not in excluded and not name.startswith(LABEL_PREFIX)
    ]


@dataclass(frozen=True)
class Scaling:
    """Fitted imputation and scaling parameters for one feature. They are None if it had no valid training values."""

    feature: str
    median: float | None = None
    mean: float | None = None
    scale: float | None = None

    @property
    def expression(self) -> str:
        """SQL expression that imputes and standardises the feature."""
        if self.median is None:
            return "double(NULL)"
        value = f"double({quote_identifier(self.feature)})"
        imputed = f"IF(abs({value}) < {INFINITY}, {value}, {double(self.median)})"
        return f"({imputed} - {double(self.mean)}) * {double(1 / self.scale)}"


def _scaling_after_imputation(feature: str, moments: Row, median: float) -> Scaling:
    """Compute scaling parameters by pooling the moments of the observed values with the median-imputed values."""
    if not moments.variance:
        return Scaling(feature, median, median, 1.0)
    observed_fraction = moments.known / moments.rows
    offset = moments.mean - median
    variance = (
        observed_fraction * moments.variance
        + observed_fraction * (1 - observed_fraction) * offset * offset
    )
    return Scaling(
        feature, median, median + observed_fraction * offset, math.sqrt(variance)
    )


def _compute_moments(finite_df: DataFrame, features: Sequence[str]) -> Row:
    moment_exprs = (
        f"struct(count(*) AS rows, count({x}) AS known, avg({x}) AS mean, "
        f"IF({varies(x)}, var_pop({x}), 0D) AS variance)"
        for x in map(quote_identifier, features)
    )
    return finite_df.selectExpr(*moment_exprs).first()


def fit_scaling(train_df: DataFrame, features: Sequence[str]) -> list[Scaling]:
    """Compute each feature's exact median, and its mean and population standard deviation after median imputation.

    Constant features get a scale of 1. MLlib's built-in stages are not used because their medians are approximate.
    """
    finite_df = with_columns(
        train_df,
        **{
            name: finite_or_null(f"double({quote_identifier(name)})")
            for name in features
        },
    )
    moments = [
        stats
        for batch in itertools.batched(features, _FEATURES_PER_PASS)
        for stats in _compute_moments(finite_df, batch)
    ]
    median_ranks = [
        ((stats.known + 1) // 2, stats.known // 2 + 1) if stats.known else ()
        for stats in moments
    ]
    median_bounds = values_at_ranks(
        finite_df.selectExpr(*map(quote_identifier, features)), median_ranks
    )
    return [
        (
            _scaling_after_imputation(
                name, stats, bounds[0] + 0.5 * (bounds[1] - bounds[0])
            )
            if bounds
            else Scaling(name)
        )
        for name, stats, bounds in zip(features, moments, median_bounds)
    ]


def standardize(df: DataFrame, scalings: Sequence[Scaling]) -> DataFrame:
    """Replace each feature with its imputed and standardised value."""
    return with_columns(
        df, **{scaling.feature: scaling.expression for scaling in scalings}
    )


def scaling_table(spark: SparkSession, scalings: Sequence[Scaling]) -> DataFrame:
    """Return the fitted parameters as a DataFrame with one row per feature."""
    return create_local_df(
        spark,
        map(astuple, scalings),
        "feature string, median double, mean double, scale double",
    )
