-- The first dated record per file and date.
-- uses: price_folder_ingest
SELECT *
FROM price_folder_ingest
WHERE trade_date IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY asset, trade_date)
