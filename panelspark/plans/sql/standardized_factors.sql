-- The factors, filled and scaled by their training statistics.
-- uses: factor_cells, factor_scaling
SELECT asset, trade_date, split_name,
       max(z) FILTER (feature = 'factor_1') AS factor_1, max(z) FILTER (feature = 'factor_2') AS factor_2,
       max(z) FILTER (feature = 'factor_3') AS factor_3, max(z) FILTER (feature = 'factor_4') AS factor_4,
       max(z) FILTER (feature = 'factor_5') AS factor_5, max(z) FILTER (feature = 'factor_6') AS factor_6,
       max(z) FILTER (feature = 'factor_7') AS factor_7, max(z) FILTER (feature = 'factor_8') AS factor_8
FROM (SELECT *, (coalesce(x, median) - mean) / scale AS z FROM factor_cells JOIN factor_scaling USING (feature))
GROUP BY ALL
