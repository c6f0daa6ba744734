-- Each hedged pair's trading under six pairs of thresholds.
-- uses: spread_zscore
WITH moves AS (
    SELECT *, lag(pair_position, 1, 0) OVER w AS held, spread - lag(spread) OVER w AS change
    FROM (
        -- include: stepped_positions spreads=spread_zscore entries=[1,1.5,2] exits=[0.25,0.5]
    )
    WHERE spread IS NOT NULL
    WINDOW w AS (PARTITION BY asset_a, asset_b, entry_z, exit_z ORDER BY trade_date)
)
SELECT asset_a, asset_b, entry_z, exit_z, count(*) FILTER (held = 0 AND pair_position <> 0) AS trade_count,
       count(*) FILTER (pair_position <> 0) AS rows_held, coalesce(sum(held * change), 0) AS spread_gain
FROM moves
GROUP BY ALL
