-- The correlations among six representative factors.
-- uses: feature_cells
WITH names AS (
    SELECT ['mom_5d', 'mom_21d', 'price_distance_20', 'rsi', 'macd_hist', 'vol_z_20d'] AS chosen
), wanted AS (
    SELECT feature_a, unnest(chosen) AS feature_b FROM (SELECT unnest(chosen) AS feature_a, chosen FROM names)
)
SELECT feature_a, feature_b, nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM wanted
LEFT JOIN feature_cells a ON a.feature = feature_a
LEFT JOIN feature_cells b ON b.feature = feature_b AND b.asset = a.asset AND b.trade_date = a.trade_date
GROUP BY ALL
