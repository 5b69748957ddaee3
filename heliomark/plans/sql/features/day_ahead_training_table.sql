-- uses: day_ahead_weather_features, label_by_peak_fraction
SELECT * EXCLUDE (mean_mid_day, pv_labeled), pv_labeled::DOUBLE AS labeled_target
FROM day_ahead_weather_features
JOIN label_by_peak_fraction USING (site_id, date)
