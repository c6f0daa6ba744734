-- Each factor's population stability index per month after the training period, over its training deciles.
-- uses: feature_matrix, feature_cells
WITH splits AS (
    -- include: date_splits rows=feature_matrix
), cells AS MATERIALIZED (
    SELECT feature, round(x, 9) AS x,
           CASE WHEN split_name <> 'train' THEN date_trunc('month', trade_date)::DATE END AS month_start
    FROM feature_cells JOIN splits USING (trade_date)
    WHERE feature NOT IN ('open_price', 'high_price', 'low_price', 'close_price', 'volume')
), cuts AS (
    SELECT feature, s[1] AS low, s[-1] AS high, [s[(k * len(s) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(x ORDER BY x) AS s FROM cells WHERE month_start IS NULL GROUP BY feature)
), shares AS MATERIALIZED (
    SELECT feature, month_start, bin, count(*) AS row_count, avg((x < low OR x > high)::INT) AS outside_share,
           (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5) AS share
    FROM (SELECT *, len([cut FOR cut IN cuts IF cut < x]) AS own_bin FROM cells JOIN cuts USING (feature)),
         range(10) AS bins(bin)
    GROUP BY feature, month_start, bin
)
SELECT feature, q.month_start, q.row_count, sum((q.share - p.share) * ln(q.share / p.share)) AS psi,
       any_value(q.outside_share) AS outside_share
FROM shares q JOIN shares p USING (feature, bin)
WHERE q.month_start IS NOT NULL AND p.month_start IS NULL
GROUP BY feature, q.month_start, q.row_count
