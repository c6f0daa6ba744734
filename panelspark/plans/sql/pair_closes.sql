-- Both legs' closes.
-- uses: watched_series
SELECT asset_a, asset_b, trade_date, close_a, close_b FROM watched_series
