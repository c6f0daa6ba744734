-- The bar with the lowest seq per asset and date.
-- uses: finite_bars
SELECT asset, trade_date, seq, open_price, high_price, low_price, close_price, volume, received_at
FROM finite_bars
QUALIFY seq = min(seq) OVER (PARTITION BY asset, trade_date)
