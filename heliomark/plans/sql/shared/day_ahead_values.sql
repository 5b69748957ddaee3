-- The day-ahead weather with one row per site, date and feature.
-- uses: day_ahead_weather_features
SELECT DISTINCT site_id, date, replace(name, 'value', measure) AS feature, value
FROM day_ahead_weather_features
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^value_|_doy$')))
