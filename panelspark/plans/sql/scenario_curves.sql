-- The curves of the three scenarios.
-- uses: scenario_timelines
SELECT scenario, trade_date, portfolio_ret, turnover, equity_curve, benchmark_curve, drawdown,
       CASE WHEN count(*) OVER w = 21 THEN avg(turnover) OVER w END AS turnover_21d
FROM scenario_timelines
WINDOW w AS (PARTITION BY scenario ORDER BY trade_date ROWS 20 PRECEDING)
