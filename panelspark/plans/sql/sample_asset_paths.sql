-- The closes of the first four clean assets.
-- uses: clean_panel
SELECT asset, trade_date, close_price
FROM clean_panel
QUALIFY dense_rank() OVER (ORDER BY asset) <= 4
