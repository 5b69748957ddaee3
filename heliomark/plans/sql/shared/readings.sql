-- Telemetry with NaN as null. pv_all is null for an incomplete reading.
SELECT *, pv_1 + pv_2 + shed_pv AS pv_all
FROM (
    SELECT site_id, utc_time, dates,
        if(isnan(COLUMNS('pv|load|grid|battery')), NULL, COLUMNS('pv|load|grid|battery')),
        received_at
    FROM telemetry
)
