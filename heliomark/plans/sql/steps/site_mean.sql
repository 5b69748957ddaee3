-- uses: label_by_temperature_date
SELECT site_id, count(winter_weather) AS n_observed, avg(winter_weather) AS mean_temperature
FROM label_by_temperature_date
GROUP BY site_id
