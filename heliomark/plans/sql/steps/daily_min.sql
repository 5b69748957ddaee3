-- uses: wide_daily_weather
SELECT site_id, date, COLUMNS('_min$') FROM wide_daily_weather
