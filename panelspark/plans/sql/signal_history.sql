-- A score is current from its own evening until the first on which a higher seq has arrived.
-- uses: received_scores
SELECT asset, trade_date, evening AS known_from, seq, alpha_signal,
       min(evening) OVER (
           PARTITION BY asset, trade_date ORDER BY seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS known_until
FROM received_scores
QUALIFY coalesce(known_from < known_until, true)
