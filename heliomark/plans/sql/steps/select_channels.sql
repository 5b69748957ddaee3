-- uses: readings
SELECT site_id, utc_time, pv_1, pv_2, shed_pv FROM readings
