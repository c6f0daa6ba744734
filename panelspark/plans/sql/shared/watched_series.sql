-- The hedged series of the watched pairs.
-- uses: watched_pairs, clean_panel
-- include: hedged_series pairs=watched_pairs bars=clean_panel
