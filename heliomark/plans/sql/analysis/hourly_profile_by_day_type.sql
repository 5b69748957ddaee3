-- uses: readings, site_holidays
SELECT r.site_id,
    if(h.site_id IS NOT NULL, 'holiday', if(isodow(dates) >= 6, 'weekend', 'weekday')) AS day_type,
    hour(dates)::INT AS local_hour,
    count(*) AS n_readings,
    avg(pv_all) AS mean_pv,
    avg(coalesce(load_1, 0)) AS mean_load
FROM readings AS r
LEFT JOIN site_holidays AS h ON h.site_id = r.site_id AND holiday_date = dates::DATE
WHERE pv_all IS NOT NULL AND dates IS NOT NULL
GROUP BY ALL
