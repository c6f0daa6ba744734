-- Each portfolio input once, with non-finite numbers as NULL.
SELECT DISTINCT asset, trade_date,
       CASE WHEN isfinite(COLUMNS('signal|vol|return')) THEN COLUMNS('signal|vol|return') END
FROM portfolio_inputs
