-- uses: counted_readings
SELECT site_id, utc_time, dates, pv_all FROM counted_readings
