-- uses: readings, site_facts
WITH buckets AS (
    SELECT site_id, time_zone, time_bucket(INTERVAL 5 MINUTE, utc_time) AS bucket,
        avg(COLUMNS(['pv_1', 'pv_2', 'shed_pv', 'pv_3_nc', 'load_1', 'grid_1', 'battery_soc']))
    FROM readings
    JOIN site_facts USING (site_id)
    WHERE listed AND utc_time >= '2022-02-12' AND utc_time < timezone('UTC', now())
    GROUP BY ALL
),
located AS (
    SELECT *, timezone(time_zone, timezone('UTC', bucket)) AS clock, date_diff('minute', bucket, clock) AS ahead
    FROM buckets
)
SELECT site_id, bucket AS utc_time,
    printf('%s%s%02d:%02d', clock::VARCHAR, if(ahead < 0, '-', '+'), abs(ahead) // 60, abs(ahead) % 60) AS dates,
    pv_1, pv_2, shed_pv, pv_3_nc, load_1, grid_1, battery_soc
FROM located
