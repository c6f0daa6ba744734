-- The metrics of the daily portfolio on the scores of each date's own evening, and on the latest ones.
-- uses: signal_join, timely_scores
WITH inputs AS MATERIALIZED (
    SELECT scenario, asset, trade_date, ann_vol_21d AS risk, fwd_return_1d AS next_return,
           CASE WHEN scenario = 'As_Known' THEN known_signal ELSE alpha_signal END AS signal,
           0.2 AS q, 1.5 AS leverage, 10 AS cost_bps, false AS is_weekly
    FROM (SELECT *, unnest(['As_Known', 'Restated']) AS scenario FROM signal_join)
    LEFT JOIN timely_scores USING (asset, trade_date)
), timelines AS (
    -- include: accounted_days rows=inputs
)
-- include: summary_metrics rows=timelines key=scenario
