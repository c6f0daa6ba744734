-- Each labelled row once, with non-finite numbers as NULL.
SELECT DISTINCT asset, trade_date, CASE WHEN isfinite(COLUMNS('^factor|^fwd')) THEN COLUMNS('^factor|^fwd') END
FROM labelled_factors
