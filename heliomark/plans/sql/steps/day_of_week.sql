SELECT site_id, utc_time, (isodow(utc_time) - 1)::INT AS week_day, (isodow(dates) - 1)::INT AS local_week_day
FROM telemetry
