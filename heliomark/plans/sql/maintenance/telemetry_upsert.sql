-- uses: readings
SELECT * EXCLUDE (pv_all), min(received_at) OVER (PARTITION BY site_id, utc_time) AS first_received_at
FROM readings
QUALIFY row_number() OVER (PARTITION BY site_id, utc_time ORDER BY received_at DESC) = 1
