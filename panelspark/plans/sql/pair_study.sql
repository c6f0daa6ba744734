-- Correlation, hedge ratio and half-life of every watched pair.
-- uses: watched_pairs, watched_series
WITH steps AS (
    SELECT *, close_a / nullif(lag(close_a) OVER w, 0) - 1 AS return_a,
           close_b / nullif(lag(close_b) OVER w, 0) - 1 AS return_b,
           lag(spread) OVER w AS previous
    FROM watched_series
    WINDOW w AS (PARTITION BY asset_a, asset_b ORDER BY trade_date)
)
SELECT asset_a, asset_b, count(trade_date) AS day_count, nullif(corr(return_a, return_b), 'NaN') AS correlation,
       any_value(hedge_ratio) AS hedge_ratio,
       CASE WHEN regr_slope(spread - previous, previous) < 0
            THEN -ln(2) / regr_slope(spread - previous, previous) END AS half_life
FROM watched_pairs LEFT JOIN steps USING (asset_a, asset_b)
GROUP BY asset_a, asset_b
