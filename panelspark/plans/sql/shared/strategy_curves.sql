-- The reports with their curves.
-- uses: distinct_reports
-- include: compounded_returns rows=distinct_reports key=strategy_id
