WITH lags AS (
    SELECT site_id, received_at,
        greatest(epoch_us(max(utc_time) OVER earlier_arrivals) - epoch_us(utc_time), 0) AS lag_us
    FROM telemetry
    WINDOW earlier_arrivals AS (
        PARTITION BY site_id ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    )
)
SELECT site_id, received_at::DATE AS received_date, count(*) AS n_rows,
    count(*) FILTER (lag_us > 0) AS n_behind,
    count(*) FILTER (lag_us > 86400000000) AS n_over_day,
    max(lag_us) // 1000000 AS max_lag_seconds
FROM lags
GROUP BY ALL
