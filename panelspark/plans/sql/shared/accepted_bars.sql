-- The weekday bars with a close that are later than all such bars before them.
-- uses: finite_bars
SELECT asset, trade_date, close_price
FROM finite_bars
WHERE isodow(trade_date) <= 5 AND close_price IS NOT NULL
QUALIFY coalesce(
    trade_date > max(trade_date)
        OVER (PARTITION BY asset ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true
)
