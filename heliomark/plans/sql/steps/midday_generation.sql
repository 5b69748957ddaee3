-- uses: counted_readings
SELECT site_id, date, count(*) AS n_mid, avg(pv_all) AS mean_mid_day
FROM counted_readings
WHERE hour(dates) BETWEEN 11 AND 16
GROUP BY ALL
