-- uses: assemble_features
SELECT *, (ntile(4) OVER (PARTITION BY site_id, labeled_target ORDER BY date) - 1)::INT AS fold
FROM (SELECT DISTINCT site_id, date, labeled_target FROM assemble_features)
