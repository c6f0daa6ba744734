-- The daily portfolio's timeline.
-- uses: daily_inputs
SELECT trade_date, gross_ret, turnover, cost, portfolio_ret, benchmark_ret, equity_curve, benchmark_curve FROM (
    -- include: accounted_days rows=daily_inputs
)
