-- uses: label_by_peak_fraction
WITH low AS (
    SELECT * FROM label_by_peak_fraction WHERE pv_labeled = '0'
),
last_days AS (
    SELECT low.site_id, low.date AS end_date, next_day.date IS NOT NULL AS recovered
    FROM low
    LEFT JOIN label_by_peak_fraction AS next_day ON next_day.site_id = low.site_id AND next_day.date = low.date + 1
    WHERE next_day.pv_labeled IS DISTINCT FROM '0'
)
SELECT low.site_id, min(date) AS start_date, end_date, count(*)::INT AS n_days,
    min(mean_mid_day) AS lowest_mid_day, recovered
FROM low
ASOF JOIN last_days ON last_days.site_id = low.site_id AND date <= end_date
GROUP BY ALL
