-- The feature matrix of the CSV files.
-- uses: prepare_prices
-- include: complete_features bars=prepare_prices
