-- Each asset's five most correlated peers.
-- uses: mutual_correlations
SELECT asset, (row_number() OVER (PARTITION BY asset ORDER BY round(correlation, 9) DESC, peer))::INT AS peer_rank,
       peer, return_count, correlation
FROM mutual_correlations
QUALIFY peer_rank <= 5
