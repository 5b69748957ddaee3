-- uses: day_ahead_values, label_by_peak_fraction
WITH ties AS (
    SELECT site_id, feature, count(*) AS n_days, corr(value, pv_labeled::DOUBLE) AS exact
    FROM day_ahead_values
    JOIN label_by_peak_fraction USING (site_id, date)
    WHERE value IS NOT NULL
    GROUP BY ALL
    HAVING n_days >= 10 AND min(value) < max(value) AND min(pv_labeled) < max(pv_labeled)
)
SELECT site_id,
    (row_number() OVER (PARTITION BY site_id ORDER BY round(abs(exact), 9) DESC, feature))::INT AS rank,
    feature, n_days, if(abs(exact) < 1e-9, 0, exact) AS r
FROM ties
QUALIFY rank <= 3
