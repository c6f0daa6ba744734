-- The score with the highest seq per asset and date.
SELECT DISTINCT asset, trade_date, seq, CASE WHEN isfinite(alpha_signal) THEN alpha_signal END AS alpha_signal
FROM alpha_signals
QUALIFY seq = max(seq) OVER (PARTITION BY asset, trade_date)
