-- uses: readings, timed_forecasts
WITH generation AS (
    SELECT site_id, date_trunc('hour', utc_time) AS hour_start, count(*) AS n_readings, avg(pv_all) AS mean_pv
    FROM readings
    WHERE pv_all IS NOT NULL
    GROUP BY ALL
),
irradiance AS (
    SELECT site_id, date_trunc('hour', valid_time) AS hour_start, count(*) AS n_forecasts, avg(ghi) AS mean_ghi
    FROM timed_forecasts
    WHERE forecasttimeoffset BETWEEN 10 AND 1445 AND ghi IS NOT NULL
    GROUP BY ALL
)
SELECT *, mean_ghi >= 200 AND mean_pv <= 0 AS alert
FROM generation
JOIN irradiance USING (site_id, hour_start)
