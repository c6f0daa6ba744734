-- The whole clean panel, with the rows that the earlier one lacks flagged.
-- uses: clean_panel, earlier_clean_panel
SELECT p.*, e.volume IS NULL AS is_new
FROM clean_panel p LEFT JOIN earlier_clean_panel e USING (asset, trade_date)
