-- The true range and its 14-day mean.
-- uses: panel_factors
SELECT asset, trade_date, true_range, atr_14 AS atr
FROM panel_factors
