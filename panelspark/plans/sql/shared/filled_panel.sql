-- The weekday panel of $bars, which has one row per asset and date.
WITH grid AS (
    SELECT asset, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date
    FROM $bars
    GROUP BY asset
), cells AS (
    SELECT asset, trade_date, unnest(['o', 'h', 'l', 'c', 'v']) AS field,
           unnest([open_price, high_price, low_price, close_price, volume]) AS x
    FROM grid LEFT JOIN $bars USING (asset, trade_date)
    WHERE isodow(trade_date) <= 5
), with_positive_volume AS (
    SELECT * REPLACE (CASE WHEN field <> 'v' OR x > 0 THEN x END AS x) FROM (
        -- include: interpolated_cells cells=cells
    )
)
SELECT asset, trade_date,
       max(x) FILTER (field = 'o') AS open_price, max(x) FILTER (field = 'h') AS high_price,
       max(x) FILTER (field = 'l') AS low_price, max(x) FILTER (field = 'c') AS close_price,
       max(x) FILTER (field = 'v') AS volume
FROM (
    -- include: interpolated_cells cells=with_positive_volume
)
GROUP BY asset, trade_date
HAVING count(x) = 5
