-- uses: good_export_cells
SELECT site_id, utc_time, dates, sum(number) AS pv_all
FROM good_export_cells
WHERE kind = 'telemetry' AND contains(name, 'pv') AND NOT contains(name, '_nc')
GROUP BY file_id, line_no, site_id, utc_time, dates
HAVING count(number) = count(*)
