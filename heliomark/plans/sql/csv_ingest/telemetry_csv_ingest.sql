-- uses: good_export_cells
SELECT file_id, site_id, utc_time, dates, name AS channel, number AS reading
FROM good_export_cells
WHERE kind = 'telemetry'
