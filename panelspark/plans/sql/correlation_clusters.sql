-- Each asset's cluster, from all that it can reach through links.
-- uses: clean_panel, mutual_correlations
WITH RECURSIVE links AS (
    SELECT asset, peer FROM mutual_correlations WHERE round(correlation, 9) >= 0.7
), reach(asset, member) AS (
    SELECT DISTINCT asset, asset FROM clean_panel
    UNION
    SELECT reach.asset, peer FROM reach JOIN links ON links.asset = member
)
SELECT asset, min(member) AS cluster_asset, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.asset = reach.asset) AS link_count
FROM reach
GROUP BY asset
