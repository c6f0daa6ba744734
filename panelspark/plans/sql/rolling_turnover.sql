-- Each strategy's mean turnover over 21 full rows.
-- uses: distinct_reports
SELECT strategy_id, trade_date, turnover,
       CASE WHEN count(turnover) OVER w = 21 THEN avg(turnover) OVER w END AS turnover_21d
FROM distinct_reports
WINDOW w AS (PARTITION BY strategy_id ORDER BY trade_date ROWS 20 PRECEDING)
