"""Brute-force reference implementations for logic that plain SQL cannot express."""

import math

import numpy as np
import pandas as pd


def reference_engle_granger(a: np.ndarray, b: np.ndarray) -> tuple[int, float]:
    """Return the Engle-Granger lag order, selected by AIC, and the test statistic."""
    residuals = a - np.polyval(np.polyfit(b, a, 1), b)
    residual_diffs = np.diff(residuals)

    def fit_adf(lags: int, start: int) -> tuple[float, float]:
        design = np.array(
            [
                [residuals[t], *residual_diffs[t - lags : t]]
                for t in range(start, len(residual_diffs))
            ]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design, residual_diffs[start:])
        variance = (
            rss / (len(design) - lags - 1) * np.linalg.inv(design.T @ design)[0, 0]
        )
        return len(design) * math.log(rss / len(design)) + 2 * (lags + 1), coefficients[
            0
        ] / math.sqrt(variance)

    max_lags = math.ceil(12 * (len(a) / 100) ** 0.25)
    best_lags = min(range(max_lags + 1), key=lambda lags: fit_adf(lags, max_lags)[0])
    return best_lags, fit_adf(best_lags, best_lags)[1]


def assert_within_rank_error(
    values: pd.Series, estimate: float, quantile: float, relative_error: float
):
    assert (values < estimate).sum() <= (quantile + relative_error) * values.count() + 1
    assert (values <= estimate).sum() >= (
        quantile - relative_error
    ) * values.count() - 1


def _compute_long_short_weights(pdf: pd.DataFrame, signal_col: str) -> pd.Series:
    signals = pdf[signal_col]
    sides = np.where(
        signals <= signals.quantile(0.2), -1, signals >= signals.quantile(0.8)
    ) * (signals.nunique() > 1)
    raw_weights = (sides / (pdf.ann_vol_21d.where(pdf.ann_vol_21d > 0) + 1e-6)).mask(
        sides == 0, 0
    )
    demeaned_weights = raw_weights - raw_weights.mean()
    return (1.5 * demeaned_weights / demeaned_weights.abs().sum()).fillna(0)


def reference_backtest_metrics(
    pdf: pd.DataFrame, signal_col: str = "alpha_signal", weekly: bool = False
) -> dict[str, float]:
    """Compute backtest metrics for the default long/short portfolio using date-by-asset matrices."""
    dates = sorted(set(pdf.trade_date))
    periods = pd.DatetimeIndex(dates).to_period("W-MON" if weekly else "D")
    rebalance_dates = pd.Series(dates).groupby(periods).min()
    weights_by_date = {
        day: _compute_long_short_weights(
            pdf[pdf.trade_date == day].set_index("asset"), signal_col
        )
        for day in rebalance_dates
    }
    weights = pd.DataFrame(weights_by_date).T.fillna(0).reindex(dates).ffill()
    returns = pdf.pivot(index="trade_date", columns="asset", values="fwd_return_1d")[
        weights.columns
    ].fillna(0)
    turnover = weights.diff().abs().sum(axis=1) / 2
    net_returns = (weights * returns).sum(axis=1) - turnover / 1000
    equity = (1 + net_returns).cumprod()
    drawdown = equity / equity.cummax() - 1
    return {
        "sharpe": net_returns.mean() / net_returns.std() * math.sqrt(252),
        "max_drawdown": drawdown.min(),
        "avg_drawdown": drawdown.mean(),
        "total_return": equity.iloc[-1] - 1,
        "relative_return": equity.iloc[-1] - (1 + returns.mean(axis=1)).prod(),
        "avg_turnover": turnover.mean(),
    }


def reference_spread_positions(zscores: list[float]) -> list[int]:
    """Compute positions row by row using the default entry and exit thresholds."""
    positions = [0]
    for zscore in zscores:
        entry = (zscore < -1.5) - (zscore > 1.5)
        positions.append(
            positions[-1] * (abs(zscore) >= 0.25) if positions[-1] else entry
        )
    return positions[1:]
