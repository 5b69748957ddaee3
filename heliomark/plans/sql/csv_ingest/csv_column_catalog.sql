-- uses: export_files, export_cells
WITH header_fields AS (
    SELECT kind, file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM export_files
    WHERE kind = 'telemetry'
),
considered AS (
    SELECT kind, file_id, column_no, cell, is_missing, number, utc
    FROM export_cells
    WHERE has_all_fields AND fields <> header
)
SELECT file_id, column_no, column_name,
    CASE
        WHEN column_name = '' THEN 'index'
        WHEN column_name IN ('dates', 'time') THEN 'time'
        WHEN contains(column_name, 'pv') AND NOT contains(column_name, '_nc') THEN 'pv'
        ELSE 'other'
    END AS role,
    CASE count(*) FILTER (NOT is_missing)
        WHEN 0 THEN 'empty'
        WHEN count(*) FILTER (regexp_full_match(cell, '-?\d+')) THEN 'integer'
        WHEN count(number) THEN 'double'
        WHEN count(utc) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (NOT is_missing) AS n_values,
    count(*) FILTER (is_missing) AS n_missing
FROM header_fields
LEFT JOIN considered USING (kind, file_id, column_no)
GROUP BY file_id, column_no, column_name
