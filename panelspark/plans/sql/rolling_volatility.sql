-- Annualised volatility over four windows.
-- uses: panel_factors
SELECT asset, trade_date, ann_vol_5d, ann_vol_10d, ann_vol_21d, ann_vol_63d
FROM panel_factors
