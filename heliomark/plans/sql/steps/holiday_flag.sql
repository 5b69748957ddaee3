-- uses: distinct_days, site_holidays
SELECT d.*, h.site_id IS NOT NULL AS is_holiday
FROM distinct_days AS d
LEFT JOIN site_holidays AS h ON h.site_id = d.site_id AND holiday_date = date
