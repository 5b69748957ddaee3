-- uses: day_ahead_values
WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month_start, feature, count(value) AS n_values,
        count(*) - count(value) AS n_missing, avg(value) AS mean
    FROM day_ahead_values
    WHERE feature NOT IN ('sin_doy', 'cos_doy')
    GROUP BY ALL
),
compared AS (
    SELECT month_start, m.feature, n_values, n_missing, mean,
        CASE WHEN min(value) < max(value) THEN (mean - avg(value)) / stddev_pop(value) END AS distance
    FROM months AS m
    LEFT JOIN day_ahead_values AS earlier ON earlier.feature = m.feature AND date < month_start
    GROUP BY month_start, m.feature, n_values, n_missing, mean
)
SELECT month_start, feature, n_values, n_missing,
    if(abs(mean) < 1e-9, 0, mean) AS month_mean,
    if(abs(distance) < 1e-9, 0, distance) AS shift
FROM compared
