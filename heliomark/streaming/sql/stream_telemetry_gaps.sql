-- uses: readings
SELECT site_id, utc_time AS gap_start, lead(utc_time) OVER (PARTITION BY site_id ORDER BY utc_time) AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (SELECT DISTINCT site_id, utc_time FROM readings WHERE pv_all IS NOT NULL)
QUALIFY gap_end > gap_start + INTERVAL 1 HOUR
