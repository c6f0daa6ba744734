-- The weight changes between consecutive weekly portfolios.
-- uses: weekly_weights
WITH books AS (
    SELECT dense_rank() OVER (ORDER BY rebalance_date) AS n, * FROM weekly_weights WHERE trade_date = rebalance_date
), changes AS (
    SELECT coalesce(b.n, a.n + 1) AS n, coalesce(b.asset, a.asset) AS asset,
           coalesce(a.weight, 0) AS old_weight, coalesce(b.weight, 0) AS new_weight
    FROM books a FULL JOIN books b ON b.n = a.n + 1 AND b.asset = a.asset
)
SELECT rebalance_date, asset, old_weight, new_weight, new_weight - old_weight AS weight_change,
       abs(weight_change) / 2 * 0.001 AS cost
FROM changes JOIN (SELECT DISTINCT n, rebalance_date FROM books) USING (n)
WHERE n > 1
