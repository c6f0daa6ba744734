-- Every record of the files whose header has all six columns.
-- uses: price_file_lines
WITH picked AS (
    SELECT r.file_path, r.line_no,
           list_transform(['Date', 'Open', 'High', 'Low', 'Close', 'Volume'],
                          lambda name: trim(r.fields[list_position(h.fields, name)], ' ')) AS fields
    FROM price_file_lines r JOIN price_file_lines h ON h.file_path = r.file_path AND h.line_no = 0
    WHERE r.line_no > 0 AND list_has_all(h.fields, ['Date', 'Open', 'High', 'Low', 'Close', 'Volume'])
), parsed AS (
    SELECT *, list_transform(fields, lambda field: CASE
               WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   AND isfinite(try_cast(field AS DOUBLE))
               THEN try_cast(field AS DOUBLE) END) AS numbers
    FROM picked
)
SELECT file_path[:-5] AS asset, line_no AS row_no,
       CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d') THEN try_cast(fields[1] AS DATE) END AS trade_date,
       numbers[2] AS open_price, numbers[3] AS high_price, numbers[4] AS low_price, numbers[5] AS close_price,
       numbers[6] AS volume
FROM parsed
