-- uses: telemetry_upsert, site_facts
WITH spans AS (
    SELECT site_id, dates::DATE AS date, pv_1 + pv_2 + shed_pv AS pv_all,
        coalesce(lead(utc_time) OVER (PARTITION BY site_id ORDER BY utc_time), utc_time) AS next_time,
        least((epoch_us(next_time) - epoch_us(utc_time)) / 3.6e9, 1) AS held
    FROM telemetry_upsert
    WHERE dates IS NOT NULL AND pv_all IS NOT NULL
),
days AS (
    SELECT site_id, date, sum(held) AS covered_hours, sum(pv_all * held) AS energy_wh, max(pv_all) AS peak_w,
        sum(pv_all * held) / max(capacity_w) AS full_load_hours
    FROM spans
    JOIN site_facts USING (site_id)
    GROUP BY ALL
)
SELECT site_id, date,
    if(covered_hours < 1e-9, 0, covered_hours) AS covered_hours,
    if(abs(energy_wh) < 1e-9, 0, energy_wh) AS energy_wh,
    if(abs(peak_w) < 1e-9, 0, peak_w) AS peak_w,
    if(abs(full_load_hours) < 1e-9, 0, full_load_hours) AS full_load_hours
FROM days
