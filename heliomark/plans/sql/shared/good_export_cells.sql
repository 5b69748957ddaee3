-- The numeric fields of the good lines of accepted exports, each with its line's times.
-- uses: export_cells
WITH judged AS (
    SELECT *,
        name IN ('time', 'dates') AND list_contains(required, name) AS is_time,
        NOT is_time AND if(kind = 'telemetry', name <> '', list_contains(required, name)) AS is_number,
        CASE WHEN is_time THEN utc IS NOT NULL WHEN is_number THEN is_missing OR number IS NOT NULL END AS is_valid
    FROM export_cells
    WHERE accepted AND has_all_fields
)
SELECT kind, file_id, site_id, line_no, name, number,
    max(utc) FILTER (name = 'time') OVER whole_line AS utc_time,
    max(wall_clock) FILTER (name = 'dates') OVER whole_line AS dates
FROM judged
WINDOW whole_line AS (PARTITION BY kind, file_id, line_no)
QUALIFY bool_and(is_valid) OVER whole_line AND is_number
