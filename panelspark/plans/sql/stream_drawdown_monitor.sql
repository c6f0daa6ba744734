-- Where each strategy stands after its last return.
-- uses: strategy_curves
SELECT strategy_id, count(*) OVER w AS day_count, trade_date AS last_date, equity_curve AS equity, peak_equity,
       drawdown,
       min(drawdown) OVER w AS max_drawdown
FROM strategy_curves
WHERE portfolio_ret IS NOT NULL
WINDOW w AS (PARTITION BY strategy_id)
QUALIFY trade_date = max(trade_date) OVER w
