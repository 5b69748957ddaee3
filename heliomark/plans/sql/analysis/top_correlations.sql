-- uses: training_values
SELECT (row_number() OVER (ORDER BY round(corr(value, target), 9) DESC, feature))::INT AS rank,
    feature, corr(value, target) AS r
FROM training_values
WHERE value IS NOT NULL
GROUP BY feature
HAVING min(value) < max(value) AND min(target) < max(target)
QUALIFY rank <= 10
