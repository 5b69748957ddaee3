-- uses: timed_forecasts
SELECT site_id, issue_time, forecasttimeoffset, air_temp, cloud_opacity, dhi, dni, dni10, dni90, ebh, ghi, ghi10, ghi90
FROM timed_forecasts
