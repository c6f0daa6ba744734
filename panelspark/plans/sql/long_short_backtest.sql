-- The daily scenario's timeline.
-- uses: scenario_timelines
SELECT trade_date, gross_ret, turnover, cost, portfolio_ret, benchmark_ret, equity_curve, benchmark_curve, drawdown
FROM scenario_timelines
WHERE scenario = 'Daily'
