-- The daily portfolio's assets and exposure by side.
-- uses: daily_positions
SELECT trade_date, count(*) AS asset_count, count(*) FILTER (side = 1) AS long_count,
       count(*) FILTER (side = -1) AS short_count,
       count(*) FILTER (side <> 0 AND coalesce(risk, 0) <= 0) AS unsized_count,
       coalesce(sum(weight) FILTER (weight > 0), 0) AS long_exposure,
       coalesce(sum(weight) FILTER (weight < 0), 0) AS short_exposure,
       coalesce(sum(weight) FILTER (side = 0), 0) AS middle_exposure, max(abs(weight)) AS max_abs_weight
FROM daily_positions
GROUP BY trade_date
