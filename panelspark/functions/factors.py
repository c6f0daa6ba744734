"""Time-series factor definitions for a cleaned panel. Window sizes are in rows, not calendar days.

Combine factor families with ``+`` and pass the result to :func:`panelspark.operators.features.with_factors`, which
evaluates them together.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from panelspark.columns import EPSILON, LABEL_PREFIX, TRADING_DAYS_PER_YEAR
from panelspark.functions.rolling import RollingWindow
from panelspark.functions.scalars import double, simple_return
from panelspark.functions.series import BY_ASSET

NEARBY_CLOSES_COLUMN = "nearby_closes"

_PREVIOUS_CLOSE = BY_ASSET.lag("close_price")

# Changes since the previous bar. Factors aggregate these intermediate columns as well as the raw bar values.
DAILY_CHANGE_EXPRS = {
    "_return": simple_return("close_price", _PREVIOUS_CLOSE),
    "_gain": f"IF(close_price < {_PREVIOUS_CLOSE}, 0D, close_price - {_PREVIOUS_CLOSE})",
    "_loss": f"IF(close_price > {_PREVIOUS_CLOSE}, 0D, {_PREVIOUS_CLOSE} - close_price)",
    "_true_range": (
        f"greatest(high_price - low_price, abs(high_price - {_PREVIOUS_CLOSE}), abs(low_price - {_PREVIOUS_CLOSE}))"
    ),
}


@dataclass(frozen=True)
class Factors:
    """SQL expressions keyed by output column name, and the rolling windows they depend on.

    ``offsets`` maps each return column to the row offset of its reference close, the price compared with the current
    close. Offsets are negative for trailing returns and positive for forward returns.
    """

    columns: Mapping[str, str]
    windows: tuple[RollingWindow, ...] = ()
    offsets: Mapping[str, int] = field(default_factory=dict)

    def __add__(self, other: "Factors") -> "Factors":
        offsets = {**self.offsets, **other.offsets}
        return Factors(
            {**self.columns, **other.columns}, self.windows + other.windows, offsets
        )


def _close_at_offset(offset: int) -> str:
    return (
        BY_ASSET.lead("close_price", offset)
        if offset > 0
        else BY_ASSET.lag("close_price", -offset)
    )


def _return_at_offset(ref_close: str, offset: int) -> str:
    return (
        simple_return(ref_close, "close_price")
        if offset > 0
        else simple_return("close_price", ref_close)
    )


def _returns(offsets: Mapping[str, int]) -> Factors:
    return Factors(
        {
            name: _return_at_offset(_close_at_offset(offset), offset)
            for name, offset in offsets.items()
        },
        offsets=offsets,
    )


def nearby_closes(returns: Factors) -> Factors:
    """Collect the reference closes of the given returns into one array column, in date order.

    Returns compress poorly. This column compresses well at any precision because each close repeats a few rows later.
    """
    return Factors(
        {
            NEARBY_CLOSES_COLUMN: f"array({', '.join(map(_close_at_offset, sorted({*returns.offsets.values()})))})"
        }
    )


def returns_from_nearby_closes(returns: Factors) -> dict[str, str]:
    """Build expressions that reconstruct the returns, bit for bit, from a row's :func:`nearby_closes`."""
    closes = {
        offset: f"{NEARBY_CLOSES_COLUMN}[{index}]"
        for index, offset in enumerate(sorted({*returns.offsets.values()}))
    }
    return {
        name: _return_at_offset(closes[offset], offset)
        for name, offset in returns.offsets.items()
    }


def trailing_returns(
    window_sizes: Iterable[int], prefixes: Sequence[str] = ("ret", "mom")
) -> Factors:
    """Define the trailing N-row return, output by default as both ``ret_Nd`` and ``mom_Nd``."""
    return _returns(
        {f"{prefix}_{size}d": -size for size in window_sizes for prefix in prefixes}
    )


def long_momentum() -> Factors:
    """Define the trailing 1-, 3-, 6- and 12-month returns."""
    return trailing_returns((21, 63, 126, 252), prefixes=["momentum"])


def volatility(window_sizes: Iterable[int]) -> Factors:
    """Define the annualised sample standard deviation of the last N daily returns."""
    windows = tuple(RollingWindow("_return", size) for size in window_sizes)
    annualisation = double(math.sqrt(TRADING_DAYS_PER_YEAR))
    return Factors(
        {
            f"ann_vol_{window.rows}d": f"{window.deviation} * {annualisation}"
            for window in windows
        },
        windows,
    )


def _relative_volume_deviation(mean: str) -> str:
    return f"try_divide(volume - {mean}, {mean} + {EPSILON})"


def volume_deviation(window_sizes: Iterable[int]) -> Factors:
    """Define the relative deviation of volume from its rolling mean. Despite the name ``vol_z``, it is no z-score."""
    windows = tuple(RollingWindow("volume", size) for size in window_sizes)
    return Factors(
        {
            f"vol_z_{window.rows}d": _relative_volume_deviation(window.mean)
            for window in windows
        },
        windows,
    )


def mean_volumes(window_sizes: Iterable[int]) -> Factors:
    """Define the rolling means used by :func:`volume_deviation`. For integer volumes, these have few digits."""
    windows = tuple(RollingWindow("volume", size) for size in window_sizes)
    return Factors(
        {f"mean_volume_{window.rows}d": window.mean for window in windows}, windows
    )


def volume_deviation_from_means(window_sizes: Iterable[int]) -> dict[str, str]:
    """Build expressions that reconstruct :func:`volume_deviation`, bit for bit, from a row's :func:`mean_volumes`."""
    return {
        f"vol_z_{size}d": _relative_volume_deviation(f"mean_volume_{size}d")
        for size in window_sizes
    }


def relative_strength_index(period: int) -> Factors:
    """Define the RSI using simple moving averages of gains and losses. Constant closes yield 0."""
    gains = RollingWindow("_gain", period)
    losses = RollingWindow("_loss", period)
    return Factors(
        {"rsi": f"100 - 100 / (1 + {gains.mean} / ({losses.mean} + {EPSILON}))"},
        (gains, losses),
    )


def true_range() -> Factors:
    """Define the true range: the high-low range extended to include any gap from the previous close."""
    return Factors({"true_range": "_true_range"})


def average_true_range(period: int) -> Factors:
    """Define the ATR as the simple moving average of the true range."""
    window = RollingWindow("_true_range", period)
    return Factors({"atr": window.mean}, (window,))


def price_zscore(window_size: int = 20) -> Factors:
    """Define the rolling z-score of the close price."""
    window = RollingWindow("close_price", window_size)
    return Factors({f"price_distance_{window_size}": window.zscore}, (window,))


def bar_shape() -> Factors:
    """Define the close's location within the high-low range (-0.5 to 0.5) and the relative intraday range."""
    bar_range = "(high_price - low_price)"
    location = f"try_divide(close_price - low_price, {bar_range} + {EPSILON}) - 0.5D"
    return Factors(
        {
            "close_location": f"IF(abs({bar_range}) > {EPSILON}, {location}, NULL)",
            "intraday_range": simple_return("high_price", "low_price"),
        }
    )


def forward_returns(horizons: Iterable[int] = (1, 5)) -> Factors:
    """Define the label columns: the return from the current close to the close N rows ahead."""
    return _returns({f"{LABEL_PREFIX}{horizon}d": horizon for horizon in horizons})
