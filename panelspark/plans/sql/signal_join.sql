-- The scored feature rows.
-- uses: feature_matrix, latest_scores
SELECT asset, trade_date, alpha_signal, ann_vol_21d, fwd_return_1d
FROM feature_matrix JOIN latest_scores USING (asset, trade_date)
