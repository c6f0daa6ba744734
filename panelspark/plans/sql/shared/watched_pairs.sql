-- The distinct requested pairs of two different assets.
SELECT DISTINCT asset_a, asset_b FROM pair_watchlist WHERE asset_a <> asset_b
