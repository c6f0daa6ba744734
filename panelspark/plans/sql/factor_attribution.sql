-- The daily portfolio's return by factor. Each date's normal equations are solved by Gauss-Jordan elimination.
-- uses: feature_matrix, signal_join
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT 'Daily' AS scenario, asset, trade_date, alpha_signal AS signal, ann_vol_21d AS risk,
           fwd_return_1d AS next_return, 0.2 AS q, 1.5 AS leverage
    FROM signal_join
), weights AS MATERIALIZED (
    -- include: sized_positions rows=inputs
), cells AS MATERIALIZED (
    SELECT *, stddev_samp(x) OVER d AS deviation, CASE WHEN i = 7 THEN x ELSE (x - avg(x) OVER d) / (deviation + 1e-9) END AS z
    FROM (
        SELECT asset, trade_date, weight, unnest(range(1, 8)) AS i,
               unnest(['mom_5d', 'mom_21d', 'price_distance_20', 'rsi', 'macd_hist', 'vol_z_20d', 'specific']) AS component,
               unnest([mom_5d, mom_21d, price_distance_20, rsi, macd_hist, vol_z_20d, next_return]) AS x
        FROM weights JOIN feature_matrix USING (asset, trade_date)
    )
    WINDOW d AS (PARTITION BY trade_date, i)
), eliminated AS (
    SELECT a.trade_date, a.i, b.i AS j, covar_pop(a.z, b.z) AS entry, var_pop(a.z) AS variance, 1 AS step,
           1::DOUBLE AS determinant
    FROM cells a JOIN cells b USING (asset, trade_date)
    WHERE a.i <= 6
    GROUP BY a.trade_date, a.i, b.i
    UNION ALL
    SELECT trade_date, i, j,
           CASE WHEN i = step THEN entry / corner ELSE entry - in_column * in_row / corner END,
           variance, step + 1, determinant * corner / corner_variance
    FROM (
        SELECT *, nullif(max(entry) FILTER (i = step AND j = step) OVER (PARTITION BY trade_date), 0) AS corner,
               max(variance) FILTER (i = step) OVER (PARTITION BY trade_date) AS corner_variance,
               max(entry) FILTER (j = step) OVER (PARTITION BY trade_date, i) AS in_column,
               max(entry) FILTER (i = step) OVER (PARTITION BY trade_date, j) AS in_row
        FROM eliminated WHERE step <= 6
    )
), components AS (
    SELECT trade_date, i, component, count(*) AS asset_count, sum(weight * z) AS weighted,
           min(min(deviation)) FILTER (i <= 6) OVER (PARTITION BY trade_date) AS least_deviation
    FROM cells GROUP BY trade_date, i, component
), fitted AS (
    SELECT c.*, CASE WHEN asset_count >= 8 AND least_deviation >= 1e-9 AND determinant >= 1e-9 THEN entry END AS slope
    FROM components c LEFT JOIN (SELECT * FROM eliminated WHERE step = 7 AND j = 7) USING (trade_date, i)
)
SELECT trade_date, component, asset_count, CASE WHEN slope IS NOT NULL THEN weighted END AS exposure,
       slope AS factor_return,
       CASE WHEN i = 7 THEN weighted - coalesce(sum(weighted * slope) OVER (PARTITION BY trade_date), 0)
            ELSE weighted * slope END AS contribution
FROM fitted
