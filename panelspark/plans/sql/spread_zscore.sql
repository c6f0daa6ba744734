-- Each watched spread and its z-score.
-- uses: watched_series
SELECT asset_a, asset_b, trade_date, spread, zscore FROM watched_series
