-- The labelled rows with their period, one row per factor.
-- uses: distinct_factors
SELECT asset, trade_date, split_name, feature, x
FROM (SELECT * FROM distinct_factors UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^factor'))))
JOIN (
    -- include: date_splits rows=distinct_factors
) USING (trade_date)
