-- uses: wide_daily_weather
SELECT site_id, date, COLUMNS('_max$') FROM wide_daily_weather
