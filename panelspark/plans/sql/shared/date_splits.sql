-- The period of each distinct date of $rows.
SELECT trade_date,
       CASE WHEN row_number() OVER (ORDER BY trade_date) <= 3 * count(*) OVER () // 5 THEN 'train'
            WHEN row_number() OVER (ORDER BY trade_date) <= 4 * count(*) OVER () // 5 THEN 'val'
            ELSE 'test' END AS split_name
FROM (SELECT DISTINCT trade_date FROM $rows)
