-- The signal's rank correlation on each date, and its mean over 21 dates.
-- uses: distinct_scores
WITH ranked AS (
    -- include: rank_correlation rows=distinct_scores group=trade_date x=alpha_signal y=next_return
)
SELECT trade_date, asset_count, ic, avg(ic) OVER (ORDER BY trade_date ROWS 20 PRECEDING) AS ic_21d
FROM (SELECT trade_date, count(alpha_signal - next_return) AS asset_count FROM distinct_scores GROUP BY trade_date)
LEFT JOIN ranked USING (trade_date)
