-- uses: counted_readings, label_by_peak_fraction
WITH early AS (
    SELECT *, max(pv_all) OVER (PARTITION BY site_id) AS peak FROM counted_readings WHERE received_at < '2022-08-01'
),
old_labels AS (
    SELECT site_id, date, if(avg(pv_all) >= 0.3::DOUBLE * max(peak), '1', '0') AS old_label
    FROM early
    WHERE hour(dates) BETWEEN 11 AND 16
    GROUP BY ALL
)
SELECT *, CASE WHEN old_label IS NULL THEN 'new' WHEN old_label = pv_labeled THEN 'same' ELSE 'flipped' END AS change
FROM label_by_peak_fraction
LEFT JOIN old_labels USING (site_id, date)
