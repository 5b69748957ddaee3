-- One row per field of every line after the header, read as a time and as a number.
-- uses: export_files
WITH body AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no FROM export_files
),
cells AS (
    SELECT *, unnest(fields) AS cell, generate_subscripts(fields, 1) AS column_no
    FROM (SELECT *, string_split(line, ',') AS fields FROM body WHERE line_no > 0)
)
SELECT *,
    header[column_no] AS name,
    len(fields) = len(header) AS has_all_fields,
    cell IN ('', 'NaN') AS is_missing,
    if(regexp_full_match(cell, '-?\d+(\.\d+)?([eE][-+]?\d+)?'), try_cast(cell AS DOUBLE), NULL) AS number,
    if(
        regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]([01]\d|2[0-3]):[0-5]\d'),
        try_strptime(cell[:19], '%Y-%m-%d %H:%M:%S'), NULL
    ) AS wall_clock,
    wall_clock - to_minutes(
        if(cell[20] = '-', -1, 1) * (try_cast(cell[21:22] AS INT) * 60 + try_cast(cell[24:25] AS INT))
    ) AS utc
FROM cells
