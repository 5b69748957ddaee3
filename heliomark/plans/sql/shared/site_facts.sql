-- Every site that any table knows, with cleaned attributes.
SELECT site_id,
    sites.site_id IS NOT NULL AS listed,
    coalesce(zones.name, 'Australia/Melbourne') AS time_zone,
    coalesce(nullif(upper(trim(region_code, ' ')), ''), 'UNKNOWN') AS region_code,
    upper(trim(sites.region_code, ' ')) AS holiday_region,
    nullif(trim(postcode, ' '), '') AS postcode,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    CASE WHEN capacity_w > 0 AND NOT isnan(capacity_w) THEN capacity_w END AS capacity_w
FROM (SELECT site_id FROM telemetry UNION SELECT site_id FROM forecasts)
FULL JOIN sites USING (site_id)
LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names()) AS zones ON zones.name = sites.time_zone
