-- uses: telemetry_upsert
SELECT site_id, time_bucket(INTERVAL 5 MINUTE, utc_time) AS bucket_start,
    count(*) AS n_readings, avg(pv_all) AS mean_pv, max(pv_all) AS max_pv
FROM (SELECT *, pv_1 + pv_2 + shed_pv AS pv_all FROM telemetry_upsert)
WHERE pv_all IS NOT NULL
GROUP BY ALL
