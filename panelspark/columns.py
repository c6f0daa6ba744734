"""Column names and constants shared across the library."""

KEY_COLUMNS = ("asset", "trade_date")
PAIR_COLUMNS = ("asset_a", "asset_b")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")

SIGNAL_COLUMN = "alpha_signal"
SMOOTHED_SIGNAL_COLUMN = "alpha_signal_smoothed"
LABEL_PREFIX = "fwd_return_"

TRADING_DAYS_PER_YEAR = 252

# Minimum number of overlapping dates required to fit a pair's regression.
MIN_PAIR_DAYS = 50

# Added to denominators that are legitimately zero for a constant series, to keep its score finite.
EPSILON = 1e-9
