-- uses: readings
SELECT site_id, time_bucket(INTERVAL 5 MINUTE, utc_time) AS utc_time,
    avg(COLUMNS(['pv_1', 'pv_2', 'shed_pv', 'pv_3_nc', 'load_1', 'grid_1', 'battery_soc']))
FROM readings
GROUP BY ALL
