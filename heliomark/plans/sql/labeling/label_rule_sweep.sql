-- uses: counted_readings, site_peak, label_by_peak_fraction
WITH days AS (
    SELECT site_id, date, last_hour, avg(pv_all) AS mean, unnest([30, 50]) AS peak_percent
    FROM (SELECT *, unnest([13, 16]) AS last_hour FROM counted_readings)
    WHERE hour(dates) BETWEEN 11 AND last_hour
    GROUP BY site_id, date, last_hour
),
judged AS (
    SELECT *, mean >= if(peak_percent = 30, 0.3, 0.5)::DOUBLE * p.site_peak AS is_high
    FROM days
    JOIN site_peak AS p USING (site_id)
    JOIN label_by_peak_fraction USING (site_id, date)
)
SELECT site_id, last_hour, peak_percent, count(*) AS n_days, count(*) FILTER (is_high) AS n_high,
    count(*) FILTER (is_high <> (pv_labeled = '1')) AS n_changed
FROM judged
GROUP BY ALL
