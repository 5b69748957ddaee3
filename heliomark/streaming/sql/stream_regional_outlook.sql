-- uses: score_saved_models, site_facts
SELECT model_id, region_code, date, count(*) AS n_sites, count(probability) AS n_scored,
    count(*) FILTER (predicted = 1) AS n_high, coalesce(sum(probability), 0) AS expected_high
FROM score_saved_models
JOIN site_facts USING (site_id)
GROUP BY ALL
