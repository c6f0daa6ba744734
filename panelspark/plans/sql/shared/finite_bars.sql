-- Dated raw bars, with non-finite numbers as NULL.
SELECT seq, asset, trade_date, received_at,
       CASE WHEN isfinite(COLUMNS('_price$|^volume$')) THEN COLUMNS('_price$|^volume$') END
FROM price_bars
WHERE trade_date IS NOT NULL
