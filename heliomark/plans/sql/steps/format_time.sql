SELECT site_id, utc_time,
    strftime(dates, '%y-%m-%d') AS day_key,
    strftime(utc_time, '%Y-%m-%dT%H:%M:%SZ') AS iso_time,
    strftime(utc_time, '%Y-%m-%d %H:%M:%S.%f') AS exact_time
FROM telemetry
