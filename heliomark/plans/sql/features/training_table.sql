-- uses: daily_weather_features, label_by_peak_fraction
SELECT * EXCLUDE (month, hour, doy, pv_labeled), pv_labeled::DOUBLE AS labeled_target
FROM daily_weather_features
JOIN label_by_peak_fraction USING (site_id, date)
