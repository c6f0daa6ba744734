-- Where each bar closed, and its width.
-- uses: panel_factors
SELECT asset, trade_date, close_location, intraday_range
FROM panel_factors
