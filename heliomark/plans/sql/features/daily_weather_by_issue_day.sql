-- uses: forecast_values
WITH samples AS (
    SELECT *, issue_time::DATE AS date, if(hour(issue_time) NOT BETWEEN 2 AND 10, value, NULL) AS mid
    FROM forecast_values
)
SELECT site_id, date, measure,
    avg(value) AS value_mean, max(value) AS value_max, min(value) AS value_min,
    avg(mid) AS value_mean_mid, max(mid) AS value_max_mid, min(mid) AS value_min_mid,
    month(date)::DOUBLE AS month, avg(hour(issue_time)) AS hour, dayofyear(date)::DOUBLE AS doy,
    sin(2 * pi() * dayofyear(date) / 365) AS sin_doy, cos(2 * pi() * dayofyear(date) / 365) AS cos_doy
FROM samples
GROUP BY ALL
