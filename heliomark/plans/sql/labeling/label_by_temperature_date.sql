-- uses: slice_days, observed_days
SELECT site_id, date, peak_w AS pv_all, temperature AS winter_weather,
    if(temperature >= avg(temperature) OVER (PARTITION BY site_id) - 1e-9, '1', '0') AS pv_labeled
FROM slice_days
LEFT JOIN observed_days USING (site_id, date)
