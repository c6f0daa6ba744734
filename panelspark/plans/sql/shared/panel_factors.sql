-- The windowed factors of the clean panel.
-- uses: clean_panel
-- include: window_factors bars=clean_panel
