-- Each strategy's curves.
-- uses: strategy_curves
SELECT strategy_id, trade_date, equity_curve, benchmark_curve, peak_equity, drawdown FROM strategy_curves
