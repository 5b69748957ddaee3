-- uses: export_generation
SELECT site_id, dates::DATE AS date, count(*) AS n_readings, max(pv_all) AS peak_w,
    avg(pv_all) FILTER (hour(dates) BETWEEN 11 AND 16) AS mean_mid_day
FROM export_generation
GROUP BY ALL
