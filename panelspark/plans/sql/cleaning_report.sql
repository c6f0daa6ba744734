-- Per asset, what cleaning discards and makes up.
-- uses: stream_dedup_bars, clean_panel
WITH days AS (
    SELECT asset, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date
    FROM price_bars
    GROUP BY asset
), grid AS (
    SELECT asset, seq, count(seq) OVER (PARTITION BY asset ORDER BY trade_date) AS run
    FROM days LEFT JOIN stream_dedup_bars USING (asset, trade_date)
    WHERE isodow(trade_date) <= 5
), runs AS (
    SELECT asset, count(*) AS length, count(*) - count(seq) AS absent FROM grid GROUP BY asset, run
), gaps AS (
    SELECT asset, sum(length)::BIGINT AS grid_days, sum(absent)::BIGINT AS absent_days, max(absent) AS longest_gap
    FROM runs
    GROUP BY asset
), raw AS (
    SELECT asset, count(*) AS raw_rows, count(*) - count(trade_date) AS undated_rows,
           count(trade_date) - count(DISTINCT trade_date) AS repeated_rows,
           count(DISTINCT trade_date) FILTER (isodow(trade_date) > 5) AS weekend_days
    FROM price_bars
    GROUP BY asset
)
SELECT raw.*, coalesce(grid_days, 0) AS grid_days, coalesce(absent_days, 0) AS absent_days,
       coalesce(longest_gap, 0) AS longest_gap, asset IN (SELECT asset FROM clean_panel) AS is_kept
FROM raw LEFT JOIN gaps USING (asset)
