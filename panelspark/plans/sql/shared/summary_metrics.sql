-- The performance figures of each $key in the compounded returns $rows.
SELECT $key, count(portfolio_ret) AS day_count,
       CASE WHEN count(DISTINCT portfolio_ret) > 1
            THEN avg(portfolio_ret) / stddev_samp(portfolio_ret) * sqrt(252) END AS sharpe,
       min(drawdown) AS max_drawdown, avg(drawdown) AS avg_drawdown, product(1 + portfolio_ret) - 1 AS total_return,
       product(1 + portfolio_ret) - coalesce(product(1 + benchmark_ret), 1) AS relative_return,
       avg(turnover) AS avg_turnover
FROM $rows
GROUP BY $key
