-- The 14-day relative strength index.
-- uses: panel_factors
SELECT asset, trade_date, rsi_14 AS rsi
FROM panel_factors
