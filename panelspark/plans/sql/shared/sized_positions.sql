-- Cuts, side and weight for each row of $rows, as if every date were a rebalance. $rows has the columns
-- scenario, asset, trade_date, signal, risk, next_return, q, leverage, cost_bps and is_weekly.
WITH sorted AS (
    SELECT scenario, trade_date, list(signal ORDER BY signal) FILTER (signal IS NOT NULL) AS s,
           any_value(q)::DECIMAL(18, 9) * (count(signal) - 1) + 1 AS low, count(signal) + 1 - low AS high
    FROM $rows
    GROUP BY scenario, trade_date
), cuts AS (
    SELECT scenario, trade_date, s[1] < s[-1] AS varies,
           s[floor(low)::INT] + (low % 1)::DOUBLE * (s[ceil(low)::INT] - s[floor(low)::INT]) AS short_cut,
           s[floor(high)::INT] + (high % 1)::DOUBLE * (s[ceil(high)::INT] - s[floor(high)::INT]) AS long_cut
    FROM sorted
), sided AS (
    SELECT *, CASE WHEN varies AND signal <= short_cut THEN -1 WHEN varies AND signal >= long_cut
                THEN 1 ELSE 0 END AS side,
           CASE WHEN side = 0 THEN 0 WHEN risk > 0 THEN side / (risk + 1e-6) END AS size
    FROM $rows JOIN cuts USING (scenario, trade_date)
), centred AS (
    SELECT *, CASE WHEN min(size) OVER d < max(size) OVER d THEN size - avg(size) OVER d END AS excess
    FROM sided
    WINDOW d AS (PARTITION BY scenario, trade_date)
)
SELECT *, coalesce(leverage * excess / sum(abs(excess)) OVER (PARTITION BY scenario, trade_date), 0) AS weight
FROM centred
