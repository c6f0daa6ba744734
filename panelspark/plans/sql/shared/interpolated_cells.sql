-- The $cells, with each NULL x filled linearly in calendar days, or by the nearest value at the ends.
SELECT asset, trade_date, field, coalesce(x, x0 + (x1 - x0) * (trade_date - d0) / (d1 - d0), x0, x1) AS x
FROM (
    SELECT *, arg_max(x, trade_date) OVER earlier AS x0, max(trade_date) FILTER (x IS NOT NULL) OVER earlier AS d0,
           arg_min(x, trade_date) OVER later AS x1, min(trade_date) FILTER (x IS NOT NULL) OVER later AS d1
    FROM $cells
    WINDOW earlier AS (PARTITION BY asset, field ORDER BY trade_date),
           later AS (PARTITION BY asset, field ORDER BY trade_date DESC)
)
