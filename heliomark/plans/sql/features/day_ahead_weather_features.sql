-- uses: forecast_values
WITH samples AS (
    SELECT *, local_time::DATE AS date, if(hour(local_time) BETWEEN 11 AND 13, value, NULL) AS mid
    FROM forecast_values
    WHERE is_daily AND forecasttimeoffset BETWEEN 10 AND 1445 AND local_time::DATE = issue_time::DATE + 1
)
SELECT site_id, date, measure,
    avg(value) AS value_mean, max(value) AS value_max, min(value) AS value_min,
    avg(mid) AS value_mean_mid, max(mid) AS value_max_mid, min(mid) AS value_min_mid,
    sin(2 * pi() * dayofyear(date) / 365) AS sin_doy, cos(2 * pi() * dayofyear(date) / 365) AS cos_doy
FROM samples
GROUP BY ALL
