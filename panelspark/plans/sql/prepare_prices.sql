-- The clean panel of the CSV files.
-- uses: first_file_records
-- include: filled_panel bars=first_file_records
