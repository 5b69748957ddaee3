-- uses: actual_vs_predicted
WITH classes AS (
    SELECT model_id, class::VARCHAR AS entry,
        coalesce(avg((actual = class)::INT) FILTER (predicted = class), 0) AS precision,
        coalesce(avg((predicted = class)::INT) FILTER (actual = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (actual = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM actual_vs_predicted)
    WHERE class IN (actual, predicted)
    GROUP BY model_id, class
)
SELECT * FROM classes
UNION ALL
SELECT model_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes
GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes
GROUP BY model_id
UNION ALL
SELECT model_id, 'accuracy', NULL, NULL, avg((actual = predicted)::INT), count(*)
FROM actual_vs_predicted
GROUP BY model_id
