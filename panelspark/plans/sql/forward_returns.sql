-- Returns over the next one and five bars.
-- uses: panel_factors
SELECT asset, trade_date, fwd_return_1d, fwd_return_5d
FROM panel_factors
