-- Returns over the last 1 to 252 bars.
-- uses: panel_factors
SELECT asset, trade_date,
       ret_1d, ret_1d AS mom_1d, ret_3d, ret_3d AS mom_3d, ret_5d, ret_5d AS mom_5d,
       ret_10d, ret_10d AS mom_10d, ret_21d, ret_21d AS mom_21d, ret_63d, ret_63d AS mom_63d,
       ret_21d AS momentum_21d, ret_63d AS momentum_63d, ret_126d AS momentum_126d, ret_252d AS momentum_252d
FROM panel_factors
