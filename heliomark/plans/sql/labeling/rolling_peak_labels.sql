-- uses: midday_generation, daily_peak_generation
SELECT m.site_id, m.date, mean_mid_day, max(peak_w) AS recent_peak,
    if(mean_mid_day >= 0.3::DOUBLE * max(peak_w), '1', '0') AS pv_labeled
FROM midday_generation AS m
JOIN daily_peak_generation AS p ON p.site_id = m.site_id AND p.date BETWEEN m.date - 29 AND m.date
GROUP BY m.site_id, m.date, mean_mid_day
