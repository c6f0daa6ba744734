-- The current scores with their five-row mean.
-- uses: latest_scores
SELECT asset, trade_date, alpha_signal,
       avg(alpha_signal) OVER (PARTITION BY asset ORDER BY trade_date ROWS 4 PRECEDING) AS alpha_signal_smoothed
FROM latest_scores
