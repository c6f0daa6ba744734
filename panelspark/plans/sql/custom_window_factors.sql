-- The feature matrix under other windows and periods.
-- uses: clean_panel
SELECT * FROM (
    SELECT asset, trade_date, open_price, high_price, low_price, close_price, volume,
           ret_2d, ret_2d AS mom_2d, ret_15d, ret_15d AS mom_15d,
           ann_vol_30d, vol_z_10d, vol_z_60d, rsi_7 AS rsi, atr_10 AS atr,
           macd, macd_signal, macd_hist, price_distance_20, close_location, intraday_range,
           ret_21d AS momentum_21d, ret_63d AS momentum_63d, ret_126d AS momentum_126d, ret_252d AS momentum_252d,
           cs_ret_1d_z, cs_vol_21d_z, fwd_return_1d, fwd_return_5d
    FROM (
        -- include: window_factors bars=clean_panel
    ) JOIN (
        -- include: exponential_averages bars=clean_panel fast=5 slow=35 signal=5
    ) USING (asset, trade_date)
)
WHERE COLUMNS(*) IS NOT NULL
