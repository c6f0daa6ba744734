-- The mean next-day return of each side.
-- uses: daily_positions
SELECT trade_date, avg(next_return) FILTER (side = 1) AS long_return,
       avg(next_return) FILTER (side = 0) AS middle_return,
       avg(next_return) FILTER (side = -1) AS short_return, long_return - short_return AS long_short_return
FROM daily_positions
GROUP BY trade_date
