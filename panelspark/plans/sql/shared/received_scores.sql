-- Each score once, with the evening of its arrival. An evening closes at 06:00 UTC on the next day.
SELECT DISTINCT asset, trade_date, seq, CASE WHEN isfinite(alpha_signal) THEN alpha_signal END AS alpha_signal,
       (make_timestamp(epoch_us(received_at)) - INTERVAL 6 HOURS)::DATE AS evening
FROM alpha_signals
