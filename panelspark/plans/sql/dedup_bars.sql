-- The first bar per asset and date, with its numbers of copies and revisions.
-- uses: finite_bars, stream_dedup_bars
SELECT k.* EXCLUDE (received_at), count(*) AS copy_count,
       count(*) FILTER (
           c.open_price IS DISTINCT FROM k.open_price OR c.high_price IS DISTINCT FROM k.high_price
           OR c.low_price IS DISTINCT FROM k.low_price OR c.close_price IS DISTINCT FROM k.close_price
           OR c.volume IS DISTINCT FROM k.volume
       ) AS revised_count
FROM stream_dedup_bars k
JOIN finite_bars c ON c.asset = k.asset AND c.trade_date = k.trade_date
GROUP BY ALL
