-- Each asset's share of the daily portfolio's return and cost.
-- uses: daily_positions
WITH cells AS (
    SELECT asset, unnest((SELECT list(DISTINCT trade_date) FROM daily_positions)) AS trade_date
    FROM (SELECT DISTINCT asset FROM daily_positions)
), grid AS (
    SELECT asset, side, next_return, coalesce(weight, 0) AS w,
           abs(w - lag(w) OVER (PARTITION BY asset ORDER BY trade_date)) AS traded
    FROM cells LEFT JOIN daily_positions USING (asset, trade_date)
)
SELECT asset, count(*) FILTER (side = 1) AS long_days, count(*) FILTER (side = -1) AS short_days,
       coalesce(sum(w * next_return), 0) AS gross_contribution, coalesce(sum(traded), 0) * 0.0005 AS cost_contribution,
       gross_contribution - cost_contribution AS net_contribution
FROM grid
GROUP BY asset
