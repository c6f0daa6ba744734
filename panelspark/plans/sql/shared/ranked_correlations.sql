-- Every pair's return correlation over the last $lookback dates of $bars, by brute force.
WITH dates AS (
    SELECT DISTINCT trade_date FROM $bars ORDER BY trade_date DESC LIMIT $lookback
), carried AS (
    SELECT asset, trade_date,
           last_value(close_price IGNORE NULLS) OVER (PARTITION BY asset ORDER BY trade_date) AS close
    FROM (SELECT asset, unnest((SELECT list(trade_date) FROM dates)) AS trade_date
        FROM (SELECT DISTINCT asset FROM $bars))
    LEFT JOIN $bars USING (asset, trade_date)
), returns AS MATERIALIZED (
    SELECT asset, trade_date, close / nullif(lag(close) OVER (PARTITION BY asset ORDER BY trade_date), 0) - 1 AS r
    FROM carried
    QUALIFY r IS NOT NULL
)
SELECT a.asset AS asset_a, b.asset AS asset_b,
       (row_number() OVER (ORDER BY round(corr(a.r, b.r), 9) DESC, a.asset, b.asset))::INT AS pair_rank,
       count(*) AS return_count, corr(a.r, b.r) AS correlation
FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.asset < b.asset
GROUP BY a.asset, b.asset
HAVING min(a.r) < max(a.r) AND min(b.r) < max(b.r)
