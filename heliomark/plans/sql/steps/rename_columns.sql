-- uses: timed_forecasts
SELECT site_id, valid_time AS time, air_temp, cloud_opacity AS cloudOpacity,
    dhi, dni, dni10, dni90, ebh, ghi, ghi10, ghi90, azimuth, zenith
FROM timed_forecasts
WHERE forecasttimeoffset IS NOT NULL
