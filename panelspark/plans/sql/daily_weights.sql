-- The daily portfolio.
-- uses: daily_positions
SELECT asset, trade_date, side, weight FROM daily_positions
