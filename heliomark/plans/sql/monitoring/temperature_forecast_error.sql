-- uses: day_ahead_values, observed_days
SELECT site_id, date_trunc('month', date)::DATE AS month_start, count(*) AS n_days,
    if(abs(avg(value - temperature)) < 1e-9, 0, avg(value - temperature)) AS bias,
    avg(abs(value - temperature)) AS mae,
    sqrt(avg((value - temperature) ** 2)) AS rmse
FROM day_ahead_values
JOIN observed_days USING (site_id, date)
WHERE feature = 'air_temp_max' AND value IS NOT NULL
GROUP BY ALL
