-- uses: counted_readings
SELECT site_id, date, count(*) AS n_readings, max(pv_all) AS peak_w FROM counted_readings GROUP BY ALL
