-- uses: wide_daily_weather
SELECT site_id, date, COLUMNS('_mean_mid$') FROM wide_daily_weather
