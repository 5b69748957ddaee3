-- Readings with whether the sun was up.
-- uses: readings, site_facts
SELECT readings.*,
    hour(utc_time) * 60 + minute(utc_time) AS m,
    2 * pi() / 365 * (dayofyear(utc_time) - 1 + (m / 60 - 12) / 24) AS g,
    229.18 * (0.000075 + 0.001868 * cos(g) - 0.032077 * sin(g) - 0.014615 * cos(2 * g) - 0.040849 * sin(2 * g)) AS e,
    0.006918 - 0.399912 * cos(g) + 0.070257 * sin(g) - 0.006758 * cos(2 * g) + 0.000907 * sin(2 * g)
        - 0.002697 * cos(3 * g) + 0.00148 * sin(3 * g) AS d,
    (
        sin(radians(latitude)) * sin(d)
        + cos(radians(latitude)) * cos(d) * cos(radians((m + e + 4 * longitude) / 4 - 180))
        > cos(radians(90.833))
    )::INT AS day_flag
FROM readings
JOIN site_facts USING (site_id)
