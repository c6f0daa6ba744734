-- The portfolio inputs under the default settings.
-- uses: distinct_scores
SELECT 'D' AS scenario, asset, trade_date, alpha_signal AS signal, risk_vol AS risk, next_return,
       0.2 AS q, 1.5 AS leverage, 10 AS cost_bps, false AS is_weekly
FROM distinct_scores
