-- Forecasts with their time-of-day and holiday features, still with their issue and lead.
-- uses: timed_forecasts, site_holidays
SELECT f.*,
    2 * pi() * (hour(valid_time) * 3600 + minute(valid_time) * 60 + second(valid_time)) / 86400 AS angle,
    if(abs(sin(angle)) < 1e-9, 0, sin(angle)) AS day_sin,
    if(abs(cos(angle)) < 1e-9, 0, cos(angle)) AS day_cos,
    (h.site_id IS NOT NULL)::DOUBLE AS is_holiday
FROM timed_forecasts AS f
LEFT JOIN site_holidays AS h ON h.site_id = f.site_id AND holiday_date = local_time::DATE
WHERE valid_time IS NOT NULL
