-- uses: label_by_peak_fraction, label_by_temperature_date
WITH counts AS (
    SELECT site_id,
        count(*) FILTER (p.pv_labeled || t.pv_labeled = '11') AS a,
        count(*) FILTER (p.pv_labeled || t.pv_labeled = '10') AS b,
        count(*) FILTER (p.pv_labeled || t.pv_labeled = '01') AS c,
        count(*) FILTER (p.pv_labeled || t.pv_labeled = '00') AS d
    FROM label_by_peak_fraction AS p
    JOIN label_by_temperature_date AS t USING (site_id, date)
    WHERE winter_weather IS NOT NULL
    GROUP BY site_id
)
SELECT site_id, a AS both_high, b AS peak_only, c AS temperature_only, d AS both_low,
    (a + d) / (a + b + c + d) AS agreement,
    2 * (a * d - b * c) / nullif((a + b) * (b + d) + (a + c) * (c + d), 0) AS kappa
FROM counts
