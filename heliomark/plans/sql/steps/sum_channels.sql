-- uses: readings
SELECT site_id, utc_time, dates, pv_all FROM readings WHERE pv_all IS NOT NULL
