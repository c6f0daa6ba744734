-- Every distinct score with the first bar of its asset and date, if they arrived within 168 hours.
-- uses: stream_dedup_bars
SELECT DISTINCT s.seq AS signal_seq, asset, trade_date,
       CASE WHEN isfinite(alpha_signal) THEN alpha_signal END AS alpha_signal,
       b.seq AS bar_seq, close_price
FROM alpha_signals s JOIN stream_dedup_bars b USING (asset, trade_date)
WHERE abs(epoch_us(s.received_at) - epoch_us(b.received_at)) <= 168 * 3600000000
