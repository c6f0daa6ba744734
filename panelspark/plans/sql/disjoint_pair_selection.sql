-- The greedy book: again and again, the best candidate whose assets are both free.
-- uses: recent_correlations
WITH RECURSIVE candidates AS (
    SELECT * FROM recent_correlations WHERE round(correlation, 9) >= 0.7
), book(pair_rank, taken) AS (
    SELECT 0, []::VARCHAR[]
    UNION ALL
    SELECT c.pair_rank, taken || [asset_a, asset_b]
    FROM book JOIN candidates c ON NOT list_has_any(taken, [asset_a, asset_b])
    QUALIFY c.pair_rank = min(c.pair_rank) OVER ()
)
SELECT asset_a, asset_b, correlation FROM candidates JOIN book USING (pair_rank)
