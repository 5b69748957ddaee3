SELECT site_id, month, generate_subscripts(entries, 1)::INT AS position,
    nullif(unnest(entries), 'NaN'::DOUBLE) AS temperature
FROM temperature_lists
UNPIVOT (entries FOR month IN (june, july, august, december, january, february))
