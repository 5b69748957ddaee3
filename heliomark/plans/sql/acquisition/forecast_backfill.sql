-- uses: label_by_peak_fraction, formatted_forecasts
SELECT l.site_id, date, valid_time, air_temp, cloud_opacity, dhi, dni, dni10, dni90, ebh, ghi, ghi10, ghi90,
    azimuth, zenith, day_sin, day_cos, is_holiday
FROM label_by_peak_fraction AS l
JOIN formatted_forecasts AS f ON f.site_id = l.site_id AND issue_time::DATE = date
WHERE is_daily AND forecasttimeoffset BETWEEN 10 AND 965
