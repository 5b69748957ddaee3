-- uses: calendar_parts
SELECT site_id, valid_time, sin(2 * pi() * doy / 365) AS sin_doy, cos(2 * pi() * doy / 365) AS cos_doy
FROM calendar_parts
