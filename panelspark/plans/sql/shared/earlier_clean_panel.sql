-- The clean panel of the bars received at least 720 hours before the last.
-- uses: finite_bars
WITH earlier_bars AS (
    SELECT * FROM finite_bars
    WHERE epoch_us(received_at) <= (SELECT epoch_us(max(received_at)) - 720 * 3600000000 FROM price_bars)
    QUALIFY seq = min(seq) OVER (PARTITION BY asset, trade_date)
)
SELECT * FROM (
    -- include: filled_panel bars=earlier_bars
)
