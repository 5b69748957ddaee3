-- uses: readings
SELECT * EXCLUDE (received_at, pv_all) FROM readings WHERE pv_all IS NOT NULL
