-- Per date, every asset's close in name order.
-- uses: clean_panel
WITH cells AS (
    SELECT trade_date, unnest((SELECT list(DISTINCT asset) FROM clean_panel)) AS asset
    FROM (SELECT DISTINCT trade_date FROM clean_panel)
)
SELECT trade_date, count(close_price) AS asset_count, list(close_price ORDER BY asset) AS closes
FROM cells LEFT JOIN clean_panel USING (asset, trade_date)
GROUP BY trade_date
