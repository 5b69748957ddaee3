-- uses: formatted_forecasts
SELECT site_id, valid_time, day_sin, day_cos FROM formatted_forecasts
