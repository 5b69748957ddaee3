-- uses: day_ahead_values, cast_columns
SELECT site_id, date, labeled_target, value, feature
FROM day_ahead_values
JOIN cast_columns USING (site_id, date)
QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY site_id, date)
