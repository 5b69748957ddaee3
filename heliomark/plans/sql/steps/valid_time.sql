-- uses: timed_forecasts
SELECT site_id, issue_time, forecasttimeoffset, valid_time, local_time
FROM timed_forecasts
WHERE forecasttimeoffset IS NOT NULL
