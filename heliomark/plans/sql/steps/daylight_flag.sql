-- uses: sunlit_readings
SELECT site_id, utc_time, day_flag FROM sunlit_readings
