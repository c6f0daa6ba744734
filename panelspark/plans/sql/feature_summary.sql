-- The twelve columns with the greatest standard deviation.
-- uses: feature_cells
SELECT feature, (row_number() OVER (ORDER BY round(stddev_samp(x), 10) DESC, feature))::INT AS std_rank,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM feature_cells
GROUP BY feature
HAVING count(*) > 1
QUALIFY std_rank <= 12
