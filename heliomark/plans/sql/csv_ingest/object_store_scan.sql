-- What reads back from the store is what was put there.
-- uses: forecast_csv_ingest
SELECT * FROM forecast_csv_ingest
