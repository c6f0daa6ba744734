-- The position in each watched spread.
-- uses: spread_zscore
SELECT asset_a, asset_b, trade_date, spread, zscore, pair_position FROM (
    -- include: stepped_positions spreads=spread_zscore entries=[1.5] exits=[0.25]
)
