-- Each labelled row's period, with the periods' last dates.
-- uses: distinct_factors
WITH splits AS (
    -- include: date_splits rows=distinct_factors
)
SELECT asset, trade_date, split_name,
       max(trade_date) FILTER (split_name = 'train') OVER () AS train_end,
       max(trade_date) FILTER (split_name <> 'test') OVER () AS val_end
FROM distinct_factors JOIN splits USING (trade_date)
QUALIFY train_end IS NOT NULL
