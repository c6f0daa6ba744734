-- Each strategy's metrics.
-- uses: strategy_curves
-- include: summary_metrics rows=strategy_curves key=strategy_id
