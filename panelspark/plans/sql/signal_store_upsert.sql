-- The current scores, compared with those received at least 720 hours before the last.
-- uses: latest_scores
SELECT s.*, CASE WHEN old_seq IS NULL THEN 'inserted' WHEN old_seq = seq THEN 'kept' ELSE 'updated' END AS merge_action
FROM latest_scores s LEFT JOIN (
    SELECT asset, trade_date, max(seq) AS old_seq FROM alpha_signals
    WHERE epoch_us(received_at) <= (SELECT epoch_us(max(received_at)) - 720 * 3600000000 FROM alpha_signals)
    GROUP BY ALL
) USING (asset, trade_date)
