-- The signal's error and pooled rank correlation per period.
-- uses: distinct_scores
WITH labelled AS (
    SELECT * FROM distinct_scores JOIN (
        -- include: date_splits rows=distinct_scores
    ) USING (trade_date)
), ranked AS (
    -- include: rank_correlation rows=labelled group=split_name x=alpha_signal y=next_return
)
SELECT split_name, count(alpha_signal - next_return) AS row_count, sqrt(avg((alpha_signal - next_return) ** 2)) AS rmse,
       any_value(ic) AS ic
FROM labelled LEFT JOIN ranked USING (split_name)
GROUP BY split_name
