-- uses: site_facts
WITH compared AS (
    SELECT site_id, utc_time, dates, timezone(time_zone, timezone('UTC', utc_time)) AS expected,
        trunc((epoch_us(dates) - epoch_us(expected)) / 1e6)::BIGINT AS error_seconds
    FROM telemetry
    JOIN site_facts USING (site_id)
)
SELECT site_id, error_seconds, count(*) AS n_readings,
    count(*) FILTER (dates::DATE <> expected::DATE) AS n_wrong_date,
    min(utc_time) AS first_time, max(utc_time) AS last_time
FROM compared
WHERE error_seconds <> 0
GROUP BY ALL
