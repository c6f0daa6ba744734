-- Per asset and date, the score with the highest seq among those that had arrived by that date's own evening.
-- uses: received_scores
SELECT asset, trade_date, seq AS known_seq, alpha_signal AS known_signal
FROM received_scores
WHERE evening <= trade_date
QUALIFY seq = max(seq) OVER (PARTITION BY asset, trade_date)
