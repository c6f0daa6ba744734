-- The feature matrix with one row per bar value or factor.
-- uses: feature_matrix
SELECT * FROM feature_matrix
UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (asset, trade_date, fwd_return_1d, fwd_return_5d))))
