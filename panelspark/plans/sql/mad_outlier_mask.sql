-- The first bars, without the prices of those whose return is far from the asset's median.
-- uses: stream_dedup_bars
WITH carried AS (
    SELECT *, last_value(close_price IGNORE NULLS) OVER (PARTITION BY asset ORDER BY trade_date) AS known_close
    FROM stream_dedup_bars
), returns AS (
    SELECT *, known_close / nullif(lag(known_close)
               OVER (PARTITION BY asset ORDER BY trade_date), 0) - 1 AS daily_return
    FROM carried
), centred AS (
    SELECT *, daily_return - median(daily_return) OVER (PARTITION BY asset) AS excess FROM returns
), scored AS (
    SELECT *, excess / (median(abs(excess)) OVER (PARTITION BY asset) + 1e-9) AS robust_z,
           coalesce(abs(robust_z) > 8, false) AS is_outlier
    FROM centred
)
SELECT asset, trade_date, CASE WHEN NOT is_outlier THEN COLUMNS('_price$') END, volume, daily_return, robust_z,
       is_outlier
FROM scored
