-- MACD of the closes in $bars with the spans $fast, $slow and $signal, row by row.
WITH RECURSIVE series AS (
    SELECT asset, list(trade_date ORDER BY trade_date) AS dates, list(close_price ORDER BY trade_date) AS closes
    FROM $bars
    GROUP BY asset
), steps(asset, n, fast, slow, signal) AS (
    SELECT asset, 1, closes[1], closes[1], 0::DOUBLE FROM series
    UNION ALL
    SELECT asset, n + 1,
           fast + (closes[n + 1] - fast) * 2 / ($fast + 1) AS next_fast,
           slow + (closes[n + 1] - slow) * 2 / ($slow + 1) AS next_slow,
           signal + (next_fast - next_slow - signal) * 2 / ($signal + 1)
    FROM steps JOIN series USING (asset)
    WHERE n < len(closes)
)
SELECT asset, dates[n] AS trade_date, fast AS ema_fast, slow AS ema_slow, fast - slow AS macd, signal AS macd_signal,
       fast - slow - signal AS macd_hist
FROM steps JOIN series USING (asset)
