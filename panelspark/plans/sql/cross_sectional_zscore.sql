-- Return and volatility against all assets of the date.
-- uses: panel_factors
SELECT asset, trade_date, ret_1d, ann_vol_21d, cs_ret_1d_z, cs_vol_21d_z
FROM panel_factors
