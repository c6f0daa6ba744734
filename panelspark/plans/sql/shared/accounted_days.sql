-- The timeline of each scenario of $rows, from a full grid of its dates and its universe.
WITH held AS MATERIALIZED (
    -- include: held_weights rows=$rows
), grid AS (
    SELECT scenario, asset, trade_date, coalesce(weight, 0) AS w, coalesce(next_return, 0) AS r,
           abs(w - lag(w) OVER (PARTITION BY scenario, asset ORDER BY trade_date)) AS traded
    FROM (SELECT DISTINCT scenario, asset FROM held)
    JOIN (SELECT DISTINCT scenario, trade_date FROM $rows) USING (scenario)
    LEFT JOIN held USING (scenario, asset, trade_date)
    LEFT JOIN $rows USING (scenario, asset, trade_date)
), days AS (
    SELECT scenario, trade_date, sum(w * r) AS gross_ret, coalesce(sum(traded), 0) / 2 AS turnover,
           turnover * any_value(cost_bps) / 10000 AS cost, gross_ret - cost AS portfolio_ret, avg(r) AS benchmark_ret
    FROM grid JOIN (SELECT DISTINCT scenario, cost_bps FROM $rows) USING (scenario)
    GROUP BY scenario, trade_date
)
-- include: compounded_returns rows=days key=scenario
