-- uses: readings, timed_forecasts
WITH winners AS (
    SELECT r.site_id, utc_time, valid_time, issue_time, ghi, cloud_opacity, air_temp
    FROM (SELECT DISTINCT site_id, utc_time FROM readings) AS r
    JOIN timed_forecasts AS f ON f.site_id = r.site_id
    WHERE received_at <= utc_time AND valid_time <= utc_time AND valid_time > utc_time - INTERVAL 3 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY r.site_id, utc_time ORDER BY valid_time DESC, issue_time DESC, received_at DESC
    ) = 1
)
SELECT site_id, utc_time, pv_all, valid_time, issue_time, ghi, cloud_opacity, air_temp
FROM readings
LEFT JOIN winners USING (site_id, utc_time)
WHERE pv_all IS NOT NULL
