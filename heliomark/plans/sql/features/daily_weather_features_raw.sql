-- uses: daily_weather_by_issue_day
SELECT * EXCLUDE (month, hour, doy, sin_doy, cos_doy), month, hour, doy, sin_doy, cos_doy
FROM daily_weather_by_issue_day
PIVOT (
    max(value_mean) AS mean, max(value_max) AS max, max(value_min) AS min,
    max(value_mean_mid) AS mean_mid, max(value_max_mid) AS max_mid, max(value_min_mid) AS min_mid
    FOR measure IN ('air_temp', 'cloud_opacity', 'dhi', 'dni', 'dni10', 'dni90', 'ebh', 'ghi', 'ghi10', 'ghi90')
)
