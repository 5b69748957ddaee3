-- uses: label_by_peak_fraction, wide_daily_weather, day_ahead_values, observed_days
SELECT *
FROM label_by_peak_fraction
FULL JOIN (SELECT site_id, date, ghi_mean, ghi_mean_mid FROM wide_daily_weather) USING (site_id, date)
FULL JOIN (
    SELECT site_id, date, value AS day_ahead_ghi_mean_mid FROM day_ahead_values WHERE feature = 'ghi_mean_mid'
) USING (site_id, date)
FULL JOIN observed_days USING (site_id, date)
