-- uses: export_files, good_export_cells
SELECT kind, file_id, bucket_name, object_key,
    CASE WHEN header IS NULL THEN 'empty' WHEN accepted THEN 'ok' ELSE 'bad_header' END AS status,
    greatest(len(lines) - 1, 0) AS n_lines,
    coalesce(n_good, 0) AS n_good,
    first_time,
    last_time
FROM export_files
LEFT JOIN (
    SELECT kind, file_id, count(DISTINCT line_no) AS n_good, min(utc_time) AS first_time, max(utc_time) AS last_time
    FROM good_export_cells
    GROUP BY ALL
) USING (kind, file_id)
