-- Every windowed factor and label of the clean panel $bars, for all window lengths in use.
WITH steps AS (
    SELECT *, lag(close_price) OVER w AS previous, close_price / nullif(previous, 0) - 1 AS r,
           (abs(close_price - previous) + (close_price - previous)) / 2 AS gain,
           (abs(close_price - previous) - (close_price - previous)) / 2 AS loss,
           greatest(high_price - low_price, abs(high_price - previous), abs(low_price - previous)) AS true_range,
           row_number() OVER w AS n
    FROM $bars
    WINDOW w AS (PARTITION BY asset ORDER BY trade_date)
), factors AS (
    SELECT *,
           close_price / nullif(lag(close_price, 1) OVER w, 0) - 1 AS ret_1d,
           close_price / nullif(lag(close_price, 2) OVER w, 0) - 1 AS ret_2d,
           close_price / nullif(lag(close_price, 3) OVER w, 0) - 1 AS ret_3d,
           close_price / nullif(lag(close_price, 5) OVER w, 0) - 1 AS ret_5d,
           close_price / nullif(lag(close_price, 10) OVER w, 0) - 1 AS ret_10d,
           close_price / nullif(lag(close_price, 15) OVER w, 0) - 1 AS ret_15d,
           close_price / nullif(lag(close_price, 21) OVER w, 0) - 1 AS ret_21d,
           close_price / nullif(lag(close_price, 63) OVER w, 0) - 1 AS ret_63d,
           close_price / nullif(lag(close_price, 126) OVER w, 0) - 1 AS ret_126d,
           close_price / nullif(lag(close_price, 252) OVER w, 0) - 1 AS ret_252d,
           CASE WHEN count(r) OVER w5 = 5 THEN stddev_samp(r) OVER w5 * sqrt(252) END AS ann_vol_5d,
           CASE WHEN count(r) OVER w10 = 10 THEN stddev_samp(r) OVER w10 * sqrt(252) END AS ann_vol_10d,
           CASE WHEN count(r) OVER w21 = 21 THEN stddev_samp(r) OVER w21 * sqrt(252) END AS ann_vol_21d,
           CASE WHEN count(r) OVER w30 = 30 THEN stddev_samp(r) OVER w30 * sqrt(252) END AS ann_vol_30d,
           CASE WHEN count(r) OVER w63 = 63 THEN stddev_samp(r) OVER w63 * sqrt(252) END AS ann_vol_63d,
           CASE WHEN n >= 5 THEN (volume - avg(volume) OVER w5) / (avg(volume) OVER w5 + 1e-9) END AS vol_z_5d,
           CASE WHEN n >= 10 THEN (volume - avg(volume) OVER w10) / (avg(volume) OVER w10 + 1e-9) END AS vol_z_10d,
           CASE WHEN n >= 20 THEN (volume - avg(volume) OVER w20) / (avg(volume) OVER w20 + 1e-9) END AS vol_z_20d,
           CASE WHEN n >= 60 THEN (volume - avg(volume) OVER w60) / (avg(volume) OVER w60 + 1e-9) END AS vol_z_60d,
           CASE WHEN n > 7 THEN 100 - 100 / (1 + avg(gain) OVER w7 / (avg(loss) OVER w7 + 1e-9)) END AS rsi_7,
           CASE WHEN n > 14 THEN 100 - 100 / (1 + avg(gain) OVER w14 / (avg(loss) OVER w14 + 1e-9)) END AS rsi_14,
           CASE WHEN n >= 10 THEN avg(true_range) OVER w10 END AS atr_10,
           CASE WHEN n >= 14 THEN avg(true_range) OVER w14 END AS atr_14,
           CASE WHEN n < 20 THEN NULL WHEN min(close_price) OVER w20 = max(close_price) OVER w20 THEN 0
                ELSE (close_price - avg(close_price) OVER w20) / (stddev_samp(close_price) OVER w20 + 1e-9)
           END AS price_distance_20,
           CASE WHEN abs(high_price - low_price) > 1e-9
                THEN (close_price - low_price) / (high_price - low_price + 1e-9) - 0.5 END AS close_location,
           high_price / nullif(low_price, 0) - 1 AS intraday_range,
           lead(close_price, 1) OVER w / nullif(close_price, 0) - 1 AS fwd_return_1d,
           lead(close_price, 5) OVER w / nullif(close_price, 0) - 1 AS fwd_return_5d
    FROM steps
    WINDOW w AS (PARTITION BY asset ORDER BY trade_date),
           w5 AS (PARTITION BY asset ORDER BY trade_date ROWS 4 PRECEDING),
           w7 AS (PARTITION BY asset ORDER BY trade_date ROWS 6 PRECEDING),
           w10 AS (PARTITION BY asset ORDER BY trade_date ROWS 9 PRECEDING),
           w14 AS (PARTITION BY asset ORDER BY trade_date ROWS 13 PRECEDING),
           w20 AS (PARTITION BY asset ORDER BY trade_date ROWS 19 PRECEDING),
           w21 AS (PARTITION BY asset ORDER BY trade_date ROWS 20 PRECEDING),
           w30 AS (PARTITION BY asset ORDER BY trade_date ROWS 29 PRECEDING),
           w60 AS (PARTITION BY asset ORDER BY trade_date ROWS 59 PRECEDING),
           w63 AS (PARTITION BY asset ORDER BY trade_date ROWS 62 PRECEDING)
)
SELECT *,
       CASE WHEN min(r) OVER d < max(r) OVER d
            THEN (r - avg(r) OVER d) / (stddev_samp(r) OVER d + 1e-9) END AS cs_ret_1d_z,
       CASE WHEN min(ann_vol_21d) OVER d < max(ann_vol_21d) OVER d
            THEN (ann_vol_21d - avg(ann_vol_21d) OVER d) / (stddev_samp(ann_vol_21d) OVER d + 1e-9) END AS cs_vol_21d_z
FROM factors
WINDOW d AS (PARTITION BY trade_date)
