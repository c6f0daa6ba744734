-- Closes, hedge ratio, spread and z-score of the $pairs on their common dates in $bars.
WITH hedged AS (
    SELECT asset_a, asset_b, a.trade_date, a.close_price AS close_a, b.close_price AS close_b,
           CASE WHEN count(*) OVER p >= 50 AND min(close_b) OVER p < max(close_b) OVER p
                THEN regr_slope(close_a, close_b) OVER p END AS hedge_ratio,
           close_a - hedge_ratio * close_b AS spread
    FROM $pairs
    JOIN $bars a ON a.asset = asset_a
    JOIN $bars b ON b.asset = asset_b AND b.trade_date = a.trade_date
    WINDOW p AS (PARTITION BY asset_a, asset_b)
)
SELECT *, CASE WHEN count(spread) OVER w < 63 THEN NULL WHEN min(spread) OVER w = max(spread) OVER w THEN 0
               ELSE (spread - avg(spread) OVER w) / (stddev_samp(spread) OVER w + 1e-9) END AS zscore
FROM hedged
WINDOW w AS (PARTITION BY asset_a, asset_b ORDER BY trade_date ROWS 62 PRECEDING)
