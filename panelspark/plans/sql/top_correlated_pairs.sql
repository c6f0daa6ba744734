-- The 25 most correlated pairs of the last year.
-- uses: recent_correlations
SELECT * FROM recent_correlations WHERE pair_rank <= 25
