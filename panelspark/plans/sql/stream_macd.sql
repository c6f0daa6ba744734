-- MACD of the accepted bars.
-- uses: accepted_bars
SELECT * FROM accepted_bars JOIN (
    -- include: exponential_averages bars=accepted_bars fast=12 slow=26 signal=9
) USING (asset, trade_date)
