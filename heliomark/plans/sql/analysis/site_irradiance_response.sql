-- uses: day_ahead_values, label_by_peak_fraction
WITH fits AS (
    SELECT site_id, count(*) AS n_days,
        count(*) >= 3 AND min(value) < max(value) AS can_fit,
        min(mean_mid_day) = max(mean_mid_day) AS is_flat,
        regr_slope(mean_mid_day, value) AS b,
        regr_intercept(mean_mid_day, value) AS a,
        corr(mean_mid_day, value) ** 2 AS r2
    FROM day_ahead_values
    JOIN label_by_peak_fraction USING (site_id, date)
    WHERE feature = 'ghi_mean_mid' AND value IS NOT NULL
    GROUP BY site_id
)
SELECT site_id, n_days,
    CASE WHEN can_fit THEN if(abs(b) < 1e-9, 0, b) END AS slope,
    CASE WHEN can_fit THEN if(abs(a) < 1e-9, 0, a) END AS intercept,
    CASE WHEN can_fit AND NOT is_flat THEN if(r2 < 1e-9, 0, r2) END AS r_squared
FROM fits
