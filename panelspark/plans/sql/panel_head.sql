-- The first five clean bars.
-- uses: clean_panel
SELECT (row_number() OVER (ORDER BY asset, trade_date))::INT AS row_no, *
FROM clean_panel
QUALIFY row_no <= 5
