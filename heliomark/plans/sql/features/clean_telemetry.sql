-- uses: sunlit_readings
SELECT site_id, utc_time, dates, pv_all, (isodow(utc_time) - 1)::INT AS week_day, day_flag
FROM sunlit_readings
WHERE pv_all IS NOT NULL
