-- uses: site_facts
SELECT * EXCLUDE (holiday_region)
FROM (SELECT site_id, count(*) AS n_readings FROM telemetry GROUP BY site_id)
JOIN site_facts USING (site_id)
