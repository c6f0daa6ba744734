-- Syncing in steps gives the same matrix as one build from the whole folder.
-- uses: feature_store_build
SELECT * FROM feature_store_build
