-- The close's 20-day z-score.
-- uses: panel_factors
SELECT asset, trade_date, price_distance_20
FROM panel_factors
