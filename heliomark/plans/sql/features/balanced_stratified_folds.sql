-- uses: training_values
WITH complete AS (
    SELECT site_id, date, target FROM training_values GROUP BY ALL HAVING count(value) = count(*)
)
SELECT site_id, date, target AS labeled_target,
    (ntile(4) OVER (PARTITION BY site_id, target ORDER BY date) - 1)::INT AS fold,
    count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS weight
FROM complete
