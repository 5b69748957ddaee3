-- uses: formatted_forecasts
SELECT site_id, valid_time, air_temp, cloud_opacity, dhi, dni, dni10, dni90, ebh, ghi, ghi10, ghi90,
    azimuth, zenith, day_sin, day_cos, is_holiday
FROM formatted_forecasts
