-- Each factor's training median, and its mean and scale once filled.
-- uses: factor_cells
WITH filled AS (
    SELECT feature, median(x) FILTER (split_name = 'train') OVER (PARTITION BY feature) AS middle,
           CASE WHEN split_name = 'train' THEN coalesce(x, middle) END AS train_x
    FROM factor_cells
)
SELECT feature, any_value(middle) AS median, avg(train_x) AS mean,
       CASE WHEN min(train_x) = max(train_x) THEN 1 ELSE stddev_pop(train_x) END AS scale
FROM filled
GROUP BY feature
