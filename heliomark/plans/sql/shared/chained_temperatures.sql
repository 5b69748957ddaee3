-- The winter lists, padded with zeros to the longest, end to end.
WITH months AS (
    SELECT site_id, greatest(len(june), len(july), len(august)) AS longest,
        unnest([june, july, august]) AS entries, unnest([0, 1, 2]) AS month_no
    FROM temperature_lists
)
SELECT site_id, (month_no * longest + place)::INT AS day_no,
    coalesce(nullif(entries[place], 'NaN'::DOUBLE), 0) AS temperature
FROM (SELECT *, unnest(generate_series(1, longest)) AS place FROM months)
