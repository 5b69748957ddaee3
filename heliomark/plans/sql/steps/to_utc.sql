-- DuckDB takes a repeated hour as its second occurrence, so step back where the hour before shows the same clock.
-- uses: site_facts
WITH converted AS (
    SELECT site_id, utc_time, dates, time_zone, timezone('UTC', timezone(time_zone, dates)) AS later,
        later - INTERVAL 1 HOUR AS earlier
    FROM telemetry
    JOIN site_facts USING (site_id)
    WHERE dates IS NOT NULL
)
SELECT site_id, utc_time, dates,
    if(timezone(time_zone, timezone('UTC', earlier)) = dates, earlier, later) AS implied_utc_time
FROM converted
