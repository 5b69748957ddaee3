-- uses: midday_generation, site_peak
SELECT site_id, date, n_mid, mean_mid_day, p.site_peak, if(mean_mid_day >= threshold, '1', '0') AS pv_labeled
FROM midday_generation
JOIN site_peak AS p USING (site_id)
