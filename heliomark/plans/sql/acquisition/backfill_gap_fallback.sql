-- uses: label_by_peak_fraction, timed_forecasts
WITH gaps AS (
    SELECT site_id, date, pv_labeled,
        (
            SELECT max(issue_time) FROM forecasts AS f WHERE f.site_id = l.site_id AND issue_time < date + TIME '06:45'
        ) AS fallback_issue_time
    FROM label_by_peak_fraction AS l
    ANTI JOIN (
        SELECT site_id, issue_time::DATE AS date
        FROM timed_forecasts
        WHERE is_daily AND forecasttimeoffset BETWEEN 10 AND 965
    ) USING (site_id, date)
)
SELECT gaps.*,
    count(DISTINCT valid_time) FILTER (valid_time BETWEEN date + TIME '06:55' AND date + TIME '22:50') AS n_usable
FROM gaps
LEFT JOIN timed_forecasts AS f ON f.site_id = gaps.site_id AND issue_time = fallback_issue_time
GROUP BY ALL
