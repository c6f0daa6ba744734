-- The span and length of each clean history.
-- uses: clean_panel
SELECT asset, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bar_count
FROM clean_panel
GROUP BY asset
