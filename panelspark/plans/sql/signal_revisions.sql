-- Per date, how the latest scores differ from those of its own evening.
-- uses: latest_scores, timely_scores, received_scores
SELECT trade_date, count(*) AS score_count, count(*) - count(known_seq) AS late_count,
       count(*) FILTER (known_seq < seq) AS revised_count,
       avg(abs(latest.alpha_signal - known_signal)) FILTER (known_seq < seq) AS mean_abs_revision,
       max(evening) AS settled_on
FROM latest_scores latest
JOIN received_scores USING (asset, trade_date, seq)
LEFT JOIN timely_scores USING (asset, trade_date)
GROUP BY trade_date
