-- The same-day training table with one row per site, date and column.
-- uses: training_table
SELECT DISTINCT site_id, date, target, replace(name, 'value', measure) AS feature, value
FROM (SELECT *, labeled_target AS target FROM training_table)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^value_|_doy$|^mean_mid_day$|^labeled_target$')))
