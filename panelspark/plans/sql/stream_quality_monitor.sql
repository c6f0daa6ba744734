-- The feed's counts per UTC day of arrival.
SELECT make_timestamp(epoch_us(received_at))::DATE AS load_date, count(*) AS row_count,
       count(DISTINCT asset) AS asset_count,
       count(*) - count(trade_date) AS undated_rows,
       count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE - trade_date > 1) AS late_rows,
       count(*) FILTER (
           coalesce(isnan(open_price) OR isnan(high_price) OR isnan(low_price) OR isnan(close_price)
               OR isnan(volume), true)
       ) AS incomplete_rows,
       count(*) FILTER (volume <= 0) AS zero_volume_rows
FROM price_bars
GROUP BY load_date
