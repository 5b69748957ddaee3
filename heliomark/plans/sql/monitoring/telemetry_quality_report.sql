-- uses: readings, site_facts
SELECT site_id, date_trunc('month', utc_time)::DATE AS month_start, listed,
    count(*) AS n_rows,
    count(*) - count(DISTINCT (utc_time, received_at)) AS n_repeats,
    count(DISTINCT (utc_time, received_at)) - count(DISTINCT utc_time) AS n_corrections,
    count(*) FILTER (pv_all IS NULL) AS n_incomplete,
    count(*) FILTER (pv_all < 0) AS n_negative,
    count(*) FILTER (pv_all > capacity_w) AS n_over_capacity,
    count(*) FILTER (dates IS NULL) AS n_no_local_time,
    count(*) FILTER (received_at > utc_time + INTERVAL 1 HOUR) AS n_late
FROM readings
JOIN site_facts USING (site_id)
GROUP BY ALL
