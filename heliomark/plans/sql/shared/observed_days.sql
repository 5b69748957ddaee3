-- The highest temperature that was reported for each site and date.
SELECT site_id, obs_date AS date, max(temperature) AS temperature
FROM observations
WHERE obs_date IS NOT NULL AND NOT isnan(temperature)
GROUP BY ALL
