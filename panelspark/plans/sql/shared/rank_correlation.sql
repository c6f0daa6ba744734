-- Per $group of $rows: the Spearman correlation of $x and $y over the rows that have both.
SELECT $group, nullif(corr(x_rank, y_rank), 'NaN') AS ic
FROM (
    SELECT $group,
           rank() OVER (PARTITION BY $group ORDER BY $x) + (count(*) OVER (PARTITION BY $group, $x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY $group ORDER BY $y) + (count(*) OVER (PARTITION BY $group, $y) - 1) / 2 AS y_rank
    FROM $rows
    WHERE $x IS NOT NULL AND $y IS NOT NULL
)
GROUP BY $group
