-- The positions on accepted bars, under the hedge ratios of the pair study.
-- uses: accepted_bars, pair_study
WITH live AS (
    SELECT asset_a, asset_b, a.trade_date, a.close_price - hedge_ratio * b.close_price AS spread,
           CASE WHEN count(*) OVER w = 63 AND min(spread) OVER w < max(spread) OVER w
                THEN (spread - avg(spread) OVER w) / (stddev_samp(spread) OVER w + 1e-9) ELSE 0 END AS zscore
    FROM pair_study
    JOIN accepted_bars a ON a.asset = asset_a
    JOIN accepted_bars b ON b.asset = asset_b AND b.trade_date = a.trade_date
    WHERE hedge_ratio IS NOT NULL
    WINDOW w AS (PARTITION BY asset_a, asset_b ORDER BY a.trade_date ROWS 62 PRECEDING)
)
SELECT asset_a, asset_b, trade_date, spread, zscore, pair_position FROM (
    -- include: stepped_positions spreads=live entries=[1.5] exits=[0.25]
)
