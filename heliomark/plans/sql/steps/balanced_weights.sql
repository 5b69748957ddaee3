-- uses: assemble_features
SELECT *,
    count(*) OVER () / (count(DISTINCT labeled_target) OVER () * count(*) OVER (PARTITION BY labeled_target)) AS weight
FROM (SELECT DISTINCT site_id, date, labeled_target FROM assemble_features)
