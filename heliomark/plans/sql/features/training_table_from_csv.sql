-- uses: export_generation, good_export_cells
WITH counted AS (
    SELECT *, max(pv_all) OVER (PARTITION BY site_id) AS peak
    FROM export_generation
    WHERE dates >= '2022-06-01' AND dates < '2023-08-30'
),
day_labels AS (
    SELECT site_id, dates::DATE AS date, avg(pv_all) AS mean_mid_day,
        (avg(pv_all) >= 0.3::DOUBLE * max(peak))::DOUBLE AS labeled_target
    FROM counted
    WHERE hour(dates) BETWEEN 11 AND 16
    GROUP BY ALL
),
samples AS (
    SELECT site_id, utc_time::DATE AS date, replace(name, 'cloudOpacity', 'cloud_opacity') AS measure,
        number AS value, if(hour(utc_time) NOT BETWEEN 2 AND 10, number, NULL) AS mid
    FROM good_export_cells
    WHERE kind = 'forecast'
)
SELECT site_id, date, measure,
    avg(value) AS value_mean, max(value) AS value_max, min(value) AS value_min,
    avg(mid) AS value_mean_mid, max(mid) AS value_max_mid, min(mid) AS value_min_mid,
    sin(2 * pi() * dayofyear(date) / 365) AS sin_doy, cos(2 * pi() * dayofyear(date) / 365) AS cos_doy,
    mean_mid_day, labeled_target
FROM samples
JOIN day_labels USING (site_id, date)
GROUP BY ALL
