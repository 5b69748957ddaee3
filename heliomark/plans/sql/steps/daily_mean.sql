-- uses: wide_daily_weather
SELECT site_id, date, COLUMNS('_mean$'), month, hour, doy, sin_doy, cos_doy FROM wide_daily_weather
