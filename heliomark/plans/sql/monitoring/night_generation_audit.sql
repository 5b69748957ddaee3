-- uses: clean_telemetry
SELECT site_id, utc_time::DATE AS date, count(*) AS n_night, count(*) FILTER (pv_all > 50) AS n_generating,
    max(pv_all) AS max_pv,
    min(utc_time) FILTER (pv_all > 50) AS first_time,
    max(utc_time) FILTER (pv_all > 50) AS last_time
FROM clean_telemetry
WHERE day_flag = 0
GROUP BY ALL
HAVING n_generating > 0
