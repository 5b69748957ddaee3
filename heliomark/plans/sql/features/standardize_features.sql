-- Each measure has one row per site-day, so a column's moments within a measure are those of the wide table.
-- uses: training_table
WITH scaled AS (
    SELECT site_id, date, measure, labeled_target, name,
        CASE
            WHEN min(value) OVER feature = max(value) OVER feature THEN 0 * value
            ELSE (value - avg(value) OVER feature) / stddev_pop(value) OVER feature
        END AS score
    FROM training_table
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^value_|_doy$|^mean_mid_day$')))
    WINDOW feature AS (PARTITION BY measure, name)
)
SELECT * EXCLUDE (labeled_target), labeled_target
FROM scaled
PIVOT (
    max(if(abs(score) < 1e-9, 0, score)) FOR name IN (
        'value_mean', 'value_max', 'value_min', 'value_mean_mid', 'value_max_mid', 'value_min_mid',
        'sin_doy', 'cos_doy', 'mean_mid_day'
    )
)
