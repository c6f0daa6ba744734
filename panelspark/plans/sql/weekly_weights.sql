-- The weekly portfolio on every date.
-- uses: daily_inputs
WITH weekly_inputs AS (
    SELECT * REPLACE (true AS is_weekly) FROM daily_inputs
)
SELECT asset, trade_date, rebalance_date, weight FROM (
    -- include: held_weights rows=weekly_inputs
)
