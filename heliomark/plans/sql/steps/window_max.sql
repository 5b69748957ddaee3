-- uses: wide_daily_weather
SELECT site_id, date, COLUMNS('_max_mid$') FROM wide_daily_weather
