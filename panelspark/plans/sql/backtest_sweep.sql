-- The metrics of every runnable config.
-- uses: distinct_scores
WITH configs AS (
    SELECT config_id AS scenario, coalesce(top_quantile, 0.2) AS q, coalesce(gross_leverage, 1.5) AS leverage,
           coalesce(cost_bps, 10) AS cost_bps, coalesce(rebalance_frequency = 'W', false) AS is_weekly,
           coalesce(smoothing_window, 1) AS smoothing
    FROM backtest_configs
), runnable AS (
    SELECT list(configs) AS settings FROM configs
    WHERE isfinite(q + leverage + cost_bps) AND q BETWEEN 0 AND 1 AND leverage >= 0 AND smoothing >= 1
), inputs AS MATERIALIZED (
    SELECT *, risk_vol AS risk,
           avg(alpha_signal)
               OVER (PARTITION BY scenario, asset ORDER BY trade_date ROWS smoothing - 1 PRECEDING) AS signal
    FROM (SELECT *, unnest((SELECT settings FROM runnable), recursive := true) FROM distinct_scores)
), timelines AS (
    -- include: accounted_days rows=inputs
)
SELECT * RENAME (scenario AS config_id) FROM (
    -- include: summary_metrics rows=timelines key=scenario
)
