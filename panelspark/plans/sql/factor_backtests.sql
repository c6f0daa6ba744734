-- The metrics of six factors as signals.
-- uses: feature_matrix, feature_cells
WITH inputs AS MATERIALIZED (
    SELECT feature AS scenario, asset, trade_date, round(x, 9) AS signal, ann_vol_21d AS risk,
           m.fwd_return_1d AS next_return,
           0.2 AS q, 1.5 AS leverage, 10 AS cost_bps, false AS is_weekly
    FROM feature_cells JOIN feature_matrix m USING (asset, trade_date)
    WHERE feature IN ('mom_5d', 'mom_21d', 'price_distance_20', 'rsi', 'macd_hist', 'vol_z_20d')
), timelines AS (
    -- include: accounted_days rows=inputs
)
SELECT * RENAME (scenario AS feature) FROM (
    -- include: summary_metrics rows=timelines key=scenario
)
