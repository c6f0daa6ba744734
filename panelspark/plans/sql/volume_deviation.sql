-- Volume relative to its rolling means.
-- uses: panel_factors
SELECT asset, trade_date, vol_z_5d, vol_z_20d
FROM panel_factors
