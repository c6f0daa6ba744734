-- Every feature row with its score, if any.
-- uses: feature_matrix, latest_scores
SELECT feature_matrix.*, alpha_signal
FROM feature_matrix LEFT JOIN latest_scores USING (asset, trade_date)
