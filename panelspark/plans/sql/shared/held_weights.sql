-- The weights that each scenario of $rows holds on every date. 1970-01-06 was a Tuesday.
WITH sized AS (
    -- include: sized_positions rows=$rows
), schedule AS (
    SELECT scenario, trade_date,
           CASE WHEN is_weekly
                THEN min(trade_date) OVER (PARTITION BY scenario, floor((trade_date - DATE '1970-01-06') / 7))
                ELSE trade_date END AS rebalance_date
    FROM (SELECT DISTINCT scenario, trade_date, is_weekly FROM $rows)
)
SELECT schedule.*, asset, weight
FROM schedule JOIN sized ON sized.scenario = schedule.scenario AND sized.trade_date = rebalance_date
