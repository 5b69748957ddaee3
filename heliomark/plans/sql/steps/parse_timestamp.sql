-- uses: export_cells
SELECT file_id, line_no::INT AS line_no,
    max(utc) FILTER (name = 'time') AS utc_time,
    max(wall_clock) FILTER (name = 'dates') AS dates
FROM export_cells
WHERE kind = 'telemetry' AND accepted
GROUP BY ALL
