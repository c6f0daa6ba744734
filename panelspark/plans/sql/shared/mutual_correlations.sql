-- The last year's correlations, seen from both assets.
-- uses: recent_correlations
SELECT unnest([asset_a, asset_b]) AS asset, unnest([asset_b, asset_a]) AS peer, return_count, correlation
FROM recent_correlations
