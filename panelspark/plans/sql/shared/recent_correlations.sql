-- Every pair's correlation over the clean panel's last year.
-- uses: clean_panel
-- include: ranked_correlations bars=clean_panel lookback=252
