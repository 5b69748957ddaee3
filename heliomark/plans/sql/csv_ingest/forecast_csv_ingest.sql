-- uses: good_export_cells
SELECT * EXCLUDE (line_no)
FROM (
    SELECT file_id, site_id, line_no, utc_time AS valid_time, name, number
    FROM good_export_cells
    WHERE kind = 'forecast'
)
PIVOT (
    max(number) FOR name IN (
        'air_temp', 'cloudOpacity' AS cloud_opacity, 'dhi', 'dni', 'dni10', 'dni90', 'ebh', 'ghi', 'ghi10', 'ghi90'
    )
)
