-- The trading rule, applied row by row to the $spreads for each of the $entries and $exits.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT asset_a, asset_b, trade_date, spread, coalesce(last_value(zscore IGNORE NULLS) OVER w, 0) AS zscore,
           row_number() OVER w AS n
    FROM $spreads
    WINDOW w AS (PARTITION BY asset_a, asset_b ORDER BY trade_date)
), series AS MATERIALIZED (
    SELECT asset_a, asset_b, list(zscore ORDER BY n) AS z FROM numbered GROUP BY ALL
), steps(asset_a, asset_b, entry_z, exit_z, n, pair_position) AS (
    SELECT *, unnest($exits)::DOUBLE, 0, 0 FROM (SELECT asset_a, asset_b, unnest($entries)::DOUBLE FROM series)
    UNION ALL
    SELECT asset_a, asset_b, entry_z, exit_z, n + 1,
           CASE WHEN pair_position <> 0 THEN CASE WHEN abs(z[n + 1]) < exit_z THEN 0 ELSE pair_position END
                WHEN z[n + 1] > entry_z THEN -1 WHEN z[n + 1] < -entry_z THEN 1 ELSE 0 END
    FROM steps JOIN series USING (asset_a, asset_b)
    WHERE n < len(z)
)
SELECT * FROM numbered JOIN steps USING (asset_a, asset_b, n)
