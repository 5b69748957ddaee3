-- Forecasts with NaN as null, and their valid time in UTC and on the site's wall clock.
-- is_daily marks the issues that serve the anchor at 07:00.
-- uses: site_facts
SELECT site_id, issue_time, forecasttimeoffset, received_at,
    CASE
        WHEN NOT isnan(COLUMNS('air_temp|cloud_opacity|dhi|dni|ebh|ghi|azimuth|zenith'))
        THEN COLUMNS('air_temp|cloud_opacity|dhi|dni|ebh|ghi|azimuth|zenith')
    END,
    issue_time + to_minutes(forecasttimeoffset) AS valid_time,
    timezone(time_zone, timezone('UTC', valid_time)) AS local_time,
    issue_time::TIME >= '06:45' AND issue_time::TIME < '06:50' AS is_daily
FROM forecasts
JOIN site_facts USING (site_id)
