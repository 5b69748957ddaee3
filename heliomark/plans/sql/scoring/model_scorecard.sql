-- The ROC area is taken from the mid-ranks of the high days (the Mann-Whitney statistic).
-- uses: actual_vs_predicted, label_by_peak_fraction
WITH days AS (
    SELECT a.*, y.pv_labeled::DOUBLE AS yesterday,
        (rank() OVER by_probability + count(*) OVER by_probability) / 2 AS mid_rank
    FROM actual_vs_predicted AS a
    LEFT JOIN label_by_peak_fraction AS y ON y.site_id = a.site_id AND y.date = a.date - 1
    WINDOW by_probability AS (PARTITION BY model_id ORDER BY round(probability, 9))
)
SELECT model_id, count(*) AS n_days,
    (sum(mid_rank * actual) - sum(actual) * (sum(actual) + 1) / 2) / nullif(sum(actual) * sum(1 - actual), 0) AS auc,
    avg((probability - actual) ** 2) AS brier,
    count(yesterday) AS n_paired,
    avg((predicted = actual)::INT) FILTER (yesterday IS NOT NULL) AS model_accuracy,
    avg((yesterday = actual)::INT) AS persistence_accuracy
FROM days
GROUP BY model_id
