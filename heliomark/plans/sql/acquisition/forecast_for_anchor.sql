-- uses: formatted_forecasts
SELECT request_id, site_id, valid_time, air_temp, cloud_opacity, dhi, dni, dni10, dni90, ebh, ghi, ghi10, ghi90,
    azimuth, zenith, day_sin, day_cos, is_holiday
FROM (SELECT DISTINCT * FROM forecast_requests)
JOIN formatted_forecasts USING (site_id)
WHERE issue_time >= anchor_time - INTERVAL 15 MINUTE
    AND issue_time < anchor_time - INTERVAL 10 MINUTE
    AND forecasttimeoffset BETWEEN 10 AND 60 * coalesce(horizon_hours, 24)::BIGINT + 5
