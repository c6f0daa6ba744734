-- The timelines of the three rebalancing scenarios on the outside scores.
-- uses: signal_join, smooth_signal
WITH inputs AS MATERIALIZED (
    SELECT scenario, asset, trade_date, ann_vol_21d AS risk, fwd_return_1d AS next_return,
           CASE WHEN scenario = 'Weekly_Smoothed' THEN alpha_signal_smoothed ELSE s.alpha_signal END AS signal,
           0.2 AS q, 1.5 AS leverage, 10 AS cost_bps, scenario <> 'Daily' AS is_weekly
    FROM (SELECT *, unnest(['Daily', 'Weekly', 'Weekly_Smoothed']) AS scenario FROM signal_join)
    JOIN smooth_signal s USING (asset, trade_date)
)
SELECT * FROM (
    -- include: accounted_days rows=inputs
)
