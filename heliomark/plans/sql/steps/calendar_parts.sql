-- uses: timed_forecasts
SELECT site_id, valid_time,
    hour(valid_time)::INT AS hour, month(valid_time)::INT AS month, dayofyear(valid_time)::INT AS doy
FROM timed_forecasts
WHERE forecasttimeoffset IS NOT NULL
