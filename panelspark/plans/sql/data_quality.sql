-- One row on the health of the raw bars.
SELECT count(*) AS row_count, count(DISTINCT asset) AS asset_count,
       min(trade_date) AS date_start, max(trade_date) AS date_end,
       avg((trade_date IS NULL)::INT) AS missing_date,
       avg(coalesce(isnan(open_price), true)::INT) AS missing_open,
       avg(coalesce(isnan(high_price), true)::INT) AS missing_high,
       avg(coalesce(isnan(low_price), true)::INT) AS missing_low,
       avg(coalesce(isnan(close_price), true)::INT) AS missing_close,
       avg(coalesce(isnan(volume), true)::INT) AS missing_volume,
       count(*) FILTER (volume <= 0) AS zero_volume_days
FROM price_bars
