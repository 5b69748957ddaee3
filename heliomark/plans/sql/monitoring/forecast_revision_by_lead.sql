-- uses: timed_forecasts
WITH kept AS (
    SELECT * FROM timed_forecasts
    WHERE forecasttimeoffset >= 0
    QUALIFY row_number() OVER (PARTITION BY site_id, issue_time, forecasttimeoffset ORDER BY received_at DESC) = 1
),
finals AS (
    SELECT * FROM kept QUALIFY issue_time = max(issue_time) OVER (PARTITION BY site_id, valid_time)
)
SELECT e.forecasttimeoffset // 60 AS lead_hour, count(*) AS n_pairs,
    avg(abs(e.ghi - f.ghi)) AS mean_abs_revision,
    avg((f.ghi BETWEEN e.ghi10 AND e.ghi90)::INT) AS band_share
FROM kept AS e
JOIN finals AS f USING (site_id, valid_time)
WHERE e.issue_time < f.issue_time AND f.ghi > 0 AND (e.ghi + e.ghi10 + e.ghi90) IS NOT NULL
GROUP BY ALL
