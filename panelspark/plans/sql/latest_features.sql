-- Each asset's last row with all factors, and its age.
-- uses: clean_panel, panel_factors, macd
SELECT * FROM (
    SELECT asset, trade_date, ((SELECT max(trade_date) FROM clean_panel) - trade_date)::INT AS age_days, close_price,
           ret_1d, ret_1d AS mom_1d, ret_3d, ret_3d AS mom_3d, ret_5d, ret_5d AS mom_5d,
           ret_10d, ret_10d AS mom_10d, ret_21d, ret_21d AS mom_21d, ret_63d, ret_63d AS mom_63d,
           ann_vol_5d, ann_vol_10d, ann_vol_21d, ann_vol_63d, vol_z_5d, vol_z_20d, rsi_14 AS rsi, atr_14 AS atr,
           macd, macd_signal, macd_hist, price_distance_20, close_location, intraday_range,
           ret_21d AS momentum_21d, ret_63d AS momentum_63d, ret_126d AS momentum_126d, ret_252d AS momentum_252d,
           cs_ret_1d_z, cs_vol_21d_z
    FROM panel_factors JOIN macd USING (asset, trade_date)
)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY asset)
