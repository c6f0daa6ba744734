-- The daily returns in $rows with the curves of each $key.
SELECT *, CASE WHEN equity_curve IS NOT NULL
            THEN max(equity_curve) OVER (PARTITION BY $key ORDER BY trade_date) END AS peak_equity,
       equity_curve / nullif(peak_equity, 0) - 1 AS drawdown
FROM (
    SELECT *, CASE WHEN portfolio_ret IS NOT NULL THEN product(1 + portfolio_ret) OVER so_far END AS equity_curve,
           CASE WHEN benchmark_ret IS NOT NULL THEN product(1 + benchmark_ret) OVER so_far END AS benchmark_curve
    FROM $rows
    WINDOW so_far AS (PARTITION BY $key ORDER BY trade_date)
)
