-- uses: counted_readings, label_by_peak_fraction
WITH peaks AS (
    SELECT site_id, list(pv_all ORDER BY pv_all)[(99 * count(*) + 99) // 100] AS robust_peak
    FROM counted_readings
    GROUP BY site_id
)
SELECT site_id, date, mean_mid_day, robust_peak,
    if(mean_mid_day >= 0.3::DOUBLE * robust_peak, '1', '0') AS pv_labeled,
    (mean_mid_day >= 0.3::DOUBLE * robust_peak) <> (l.pv_labeled = '1') AS changed
FROM label_by_peak_fraction AS l
JOIN peaks USING (site_id)
