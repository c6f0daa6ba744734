-- The feature matrix of the raw bars.
-- uses: clean_panel
-- include: complete_features bars=clean_panel
