-- uses: midday_generation, site_peak
SELECT site_id, date, mean_mid_day, if(mean_mid_day >= threshold, '1', '0') AS pv_labeled
FROM midday_generation
JOIN site_peak USING (site_id)
