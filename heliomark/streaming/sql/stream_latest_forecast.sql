-- uses: timed_forecasts
SELECT site_id, valid_time, issue_time, received_at,
    air_temp, cloud_opacity, dhi, dni, dni10, dni90, ebh, ghi, ghi10, ghi90
FROM timed_forecasts
WHERE valid_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, valid_time ORDER BY issue_time DESC, received_at DESC) = 1
