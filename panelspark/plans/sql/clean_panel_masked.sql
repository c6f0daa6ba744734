-- The clean panel, with outliers interpolated over.
-- uses: mad_outlier_mask
SELECT p.*, coalesce(m.is_outlier, false) AS was_masked
FROM (
-- include: filled_panel bars=mad_outlier_mask
) p
LEFT JOIN mad_outlier_mask m USING (asset, trade_date)
