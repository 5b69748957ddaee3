-- uses: forecast_issue_scan
SELECT * EXCLUDE (anchor_date), issue_time + to_minutes(forecasttimeoffset) AS valid_time
FROM forecast_issue_scan
WHERE forecasttimeoffset BETWEEN 10 AND 965 AND hour(valid_time) NOT BETWEEN 2 AND 10
