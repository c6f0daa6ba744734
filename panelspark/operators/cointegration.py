"""Run the Engle-Granger (1987) two-step cointegration test on any number of pairs in parallel.

Lag selection compares about two dozen nested regressions per pair, which Spark aggregates cannot express. Instead,
Spark groups the rows into one daily series per pair, and NumPy factorises each pair's design matrix.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.columns import MIN_PAIR_DAYS, PAIR_COLUMNS

# MacKinnon's (1994) p-value surface for two series and an intercept: polynomial coefficients in ascending degree,
# the cutoff statistic between the two polynomials, and the bounds outside which p is 0 or 1.
_SMALL_P_COEFFICIENTS = (2.92, 1.5012, 0.039796)
_LARGE_P_COEFFICIENTS = (2.1945, 0.64695, -0.29198, -0.042377)
_SWITCH_TAU = -2.62
_LEAST_TAU = -18.86
_GREATEST_TAU = 0.92

# At or above this first-stage R-squared the residuals are floating-point noise, so the pair is treated as cointegrated.
_COLLINEAR_R_SQUARED = 0.99999851

_RESULT_FIELDS = {
    "day_count": pa.int64(),
    "lag_count": pa.int32(),
    "tau": pa.float64(),
    "pvalue": pa.float64(),
}
_RESULT_SCHEMA = "asset_a string, asset_b string, day_count bigint, lag_count int, tau double, pvalue double"


def unit_root_pvalue(tau: float) -> float:
    """Return the p-value of ``tau`` under the null hypothesis of no cointegration."""
    if not _LEAST_TAU <= tau <= _GREATEST_TAU:
        return float(tau > _GREATEST_TAU)
    coefficients = (
        _SMALL_P_COEFFICIENTS if tau <= _SWITCH_TAU else _LARGE_P_COEFFICIENTS
    )
    return (
        math.erfc(-np.polynomial.polynomial.polyval(tau, coefficients) / math.sqrt(2))
        / 2
    )


def _adf_regression_inputs(
    residuals: np.ndarray, lags: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lagged level, the ``lags`` lagged differences (most recent first) and the target difference."""
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(residuals), lags + 1)[
        :, ::-1
    ]
    return residuals[lags:-1], diffs[:, 1:], diffs[:, 0]


def _select_lag_by_aic(residuals: np.ndarray) -> int:
    """Return the lag order that minimises AIC. One QR factorisation gives the RSS of every nested regression."""
    max_lag = math.ceil(12 * (len(residuals) / 100) ** 0.25)
    lagged_level, lagged_diffs, target = _adf_regression_inputs(residuals, max_lag)
    sums_of_squares = (
        np.linalg.qr(np.column_stack([lagged_level, lagged_diffs, target]), mode="r")[
            1:, -1
        ]
        ** 2
    )
    rss = np.cumsum(sums_of_squares[::-1])[::-1]
    return int(np.argmin(len(target) * np.log(rss) + 2 * np.arange(max_lag + 1)))


def _adf_statistic(residuals: np.ndarray, lags: int) -> float:
    """Return the lagged level's t-statistic. As the last regressor, it only needs the bottom-right 2x2 block of R."""
    lagged_level, lagged_diffs, target = _adf_regression_inputs(residuals, lags)
    (pivot, effect), (_, residual_norm) = np.linalg.qr(
        np.column_stack([lagged_diffs, lagged_level, target]), mode="r"
    )[-2:, -2:]
    return float(
        pivot
        / abs(pivot)
        * effect
        / abs(residual_norm)
        * math.sqrt(len(target) - lags - 1)
    )


def _engle_granger_test(
    a: np.ndarray, b: np.ndarray
) -> tuple[int | None, float | None, float | None]:
    if len(a) < MIN_PAIR_DAYS or np.ptp(a) == 0 or np.ptp(b) == 0:
        return None, None, None
    with np.errstate(all="ignore"):
        a, b = a - a.mean(), b - b.mean()
        residuals = a - (a @ b) / (b @ b) * b
        if 1 - (residuals @ residuals) / (a @ a) >= _COLLINEAR_R_SQUARED:
            return None, None, 0.0
        lags = _select_lag_by_aic(residuals)
        tau = _adf_statistic(residuals, lags)
    return (
        (lags, tau, unit_root_pvalue(tau)) if math.isfinite(tau) else (None, None, None)
    )


def _test_pair_cointegration(series: pa.Table) -> pa.Table:
    sorted_series = series.sort_by("trade_date")
    values = (
        len(sorted_series),
        *_engle_granger_test(
            sorted_series["close_a"].to_numpy(), sorted_series["close_b"].to_numpy()
        ),
    )
    results = {
        name: pa.array([value], dtype)
        for (name, dtype), value in zip(_RESULT_FIELDS.items(), values)
    }
    return pa.table(
        {**{leg: sorted_series[leg][:1] for leg in PAIR_COLUMNS}, **results}
    )


def cointegration_tests(aligned_closes: DataFrame) -> DataFrame:
    """Test each pair for cointegration, returning the selected ``lag_count``, the statistic ``tau`` and its ``pvalue``.

    Pairs with too little history or degenerate prices return NULLs instead of failing the job.
    """
    series_df = aligned_closes.select(*PAIR_COLUMNS, "trade_date", "close_a", "close_b")
    return series_df.groupBy(*PAIR_COLUMNS).applyInArrow(
        _test_pair_cointegration, _RESULT_SCHEMA
    )
