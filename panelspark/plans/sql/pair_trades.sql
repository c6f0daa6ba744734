-- The runs of held rows.
-- uses: pair_positions
WITH islands AS (
    SELECT *, lead(trade_date) OVER w AS next_date, coalesce(lead(spread) OVER w, spread) AS next_spread,
           count(*) FILTER (pair_position = 0) OVER w AS island
    FROM pair_positions
    WINDOW w AS (PARTITION BY asset_a, asset_b ORDER BY trade_date)
)
SELECT asset_a, asset_b, min(trade_date) AS entry_date, last(next_date ORDER BY trade_date) AS exit_date,
       any_value(pair_position) AS direction, count(*) AS rows_held, first(spread ORDER BY trade_date) AS entry_spread,
       last(next_spread ORDER BY trade_date) AS exit_spread, direction * (exit_spread - entry_spread) AS spread_gain
FROM islands
WHERE pair_position <> 0
GROUP BY asset_a, asset_b, island
