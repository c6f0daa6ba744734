-- Each file's status, missing columns and counts of unreadable records.
-- uses: price_file_lines, price_folder_ingest
WITH checked AS (
    SELECT f.file_path,
           list_filter(['Date', 'Open', 'High', 'Low', 'Close', 'Volume'],
                       lambda name: NOT coalesce(list_contains(h.fields, name), false)) AS missing,
           CASE WHEN NOT regexp_full_match(f.file_path, 'Asset_[^/]*\.csv') THEN 'ignored'
                WHEN len(missing) > 0 THEN 'rejected' ELSE 'accepted' END AS file_status
    FROM price_files f LEFT JOIN price_file_lines h ON h.file_path = f.file_path AND h.line_no = 0
), counted AS (
    SELECT file_path, file_status, missing, count(row_no) AS record_count,
           count(row_no) - count(trade_date) AS undated_count,
           count(row_no) - count(open_price + high_price + low_price + close_price + volume) AS incomplete_count
    FROM checked LEFT JOIN price_folder_ingest ON asset || '.csv' = file_path
    GROUP BY ALL
)
SELECT file_path, file_status,
       CASE WHEN file_status = 'rejected' THEN array_to_string(missing, ',') END AS missing_columns,
       CASE WHEN file_status = 'accepted' THEN COLUMNS('_count$') END
FROM counted
