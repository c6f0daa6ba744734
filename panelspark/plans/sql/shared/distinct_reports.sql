-- Each daily report once, with non-finite numbers as NULL.
SELECT DISTINCT strategy_id, trade_date,
       CASE WHEN isfinite(COLUMNS('_ret$|turnover')) THEN COLUMNS('_ret$|turnover') END
FROM track_records
