-- uses: readings
SELECT request_id, site_id, utc_time, dates, pv_1, pv_2, shed_pv, pv_3_nc, load_1, grid_1, battery_soc
FROM (SELECT DISTINCT * FROM telemetry_requests)
JOIN readings USING (site_id)
WHERE utc_time >= coalesce(start_time, '2022-02-12') AND utc_time < coalesce(end_time, timezone('UTC', now()))
