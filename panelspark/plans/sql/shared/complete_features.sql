-- The rows of the clean panel $bars that have all default factors and labels.
SELECT * FROM (
    SELECT asset, trade_date, open_price, high_price, low_price, close_price, volume,
           ret_1d, ret_1d AS mom_1d, ret_3d, ret_3d AS mom_3d, ret_5d, ret_5d AS mom_5d,
           ret_10d, ret_10d AS mom_10d, ret_21d, ret_21d AS mom_21d, ret_63d, ret_63d AS mom_63d,
           ann_vol_5d, ann_vol_10d, ann_vol_21d, ann_vol_63d, vol_z_5d, vol_z_20d, rsi_14 AS rsi, atr_14 AS atr,
           macd, macd_signal, macd_hist, price_distance_20, close_location, intraday_range,
           ret_21d AS momentum_21d, ret_63d AS momentum_63d, ret_126d AS momentum_126d, ret_252d AS momentum_252d,
           cs_ret_1d_z, cs_vol_21d_z, fwd_return_1d, fwd_return_5d
    FROM (
        -- include: window_factors bars=$bars
    ) JOIN (
        -- include: exponential_averages bars=$bars fast=12 slow=26 signal=9
    ) USING (asset, trade_date)
)
WHERE COLUMNS(*) IS NOT NULL
