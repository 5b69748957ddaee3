-- uses: day_ahead_values
WITH days AS (
    SELECT site_id, date, map(list(feature), list(value)) AS features FROM day_ahead_values GROUP BY ALL
),
pairs AS (
    SELECT *, unnest((SELECT list(m) FROM saved_models AS m)) AS model FROM days
),
contributions AS (
    SELECT model.model_id, site_id, date,
        [model.intercept] || [
            term.weight * (features[term.feature] - term.center) / if(term.spread = 0, 1, term.spread)
            FOR term IN model.terms
        ] AS parts
    FROM pairs
)
SELECT model_id, site_id, date,
    if(list_count(parts) = len(parts), nullif(1 / (1 + exp(-list_sum(parts))), 'NaN'::DOUBLE), NULL) AS probability,
    (probability > 0.5)::DOUBLE AS predicted
FROM contributions
