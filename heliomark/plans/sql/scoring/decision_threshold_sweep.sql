-- uses: actual_vs_predicted
WITH calls AS (
    SELECT *, probability > threshold_percent / 100 AS called_high
    FROM (SELECT *, unnest(generate_series(1, 99))::INT AS threshold_percent FROM actual_vs_predicted)
),
counts AS (
    SELECT model_id, threshold_percent,
        count(*) FILTER (called_high AND actual = 1) AS tp,
        count(*) FILTER (called_high AND actual = 0) AS fp,
        count(*) FILTER (NOT called_high AND actual = 1) AS fn,
        count(*) FILTER (NOT called_high AND actual = 0) AS tn,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM calls
    GROUP BY model_id, threshold_percent
)
SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold_percent) = 1 AS best
FROM counts
