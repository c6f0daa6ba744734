-- Deliveries change nothing about the loaded records.
-- uses: price_folder_ingest
SELECT * FROM price_folder_ingest
