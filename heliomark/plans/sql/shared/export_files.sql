-- Both kinds of CSV export, split into lines, with whether the header is acceptable.
SELECT kind, file_id, site_id, bucket_name, object_key,
    [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') IF line <> ''] AS lines,
    string_split(lines[1], ',') AS header,
    required,
    coalesce(list_has_all(header, required) AND len(list_distinct(header)) = len(header), false) AS accepted
FROM (
    SELECT 'telemetry' AS kind, ['dates', 'time'] AS required, * FROM telemetry_files
    UNION ALL
    SELECT 'forecast',
        ['time', 'air_temp', 'cloudOpacity', 'dhi', 'dni', 'dni10', 'dni90', 'ebh', 'ghi', 'ghi10', 'ghi90'], *
    FROM forecast_files
)
