-- A day of nulls is added, so that every pair has a row even when there are no training days.
-- uses: training_values
WITH column_values AS (
    SELECT site_id, date, feature, value FROM training_values
    UNION ALL
    SELECT 0, DATE '0001-01-01',
        unnest(
            ['sin_doy', 'cos_doy', 'mean_mid_day', 'labeled_target'] || flatten([
                [measure || suffix FOR suffix IN ['_mean', '_max', '_min', '_mean_mid', '_max_mid', '_min_mid']]
                FOR measure IN [
                    'air_temp', 'cloud_opacity', 'dhi', 'dni', 'dni10', 'dni90', 'ebh', 'ghi', 'ghi10', 'ghi90'
                ]
            ])
        ),
        NULL
),
pairs AS (
    SELECT a.feature AS column_a, b.feature AS column_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM column_values AS a
    JOIN column_values AS b USING (site_id, date)
    WHERE a.feature <= b.feature
)
SELECT column_a, column_b, count(x) AS n_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN if(abs(corr(x, y)) < 1e-9, 0, corr(x, y)) END AS r
FROM pairs
GROUP BY ALL
