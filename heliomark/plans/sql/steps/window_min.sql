-- uses: wide_daily_weather
SELECT site_id, date, COLUMNS('_min_mid$') FROM wide_daily_weather
