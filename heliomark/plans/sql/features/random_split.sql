-- uses: training_table
SELECT site_id, date,
    if(
        row_number() OVER (PARTITION BY site_id ORDER BY md5(concat_ws(':', 42, site_id, date)) DESC)
            <= ceil(count(*) OVER (PARTITION BY site_id) / 4),
        'test', 'train'
    ) AS split,
    labeled_target
FROM (SELECT DISTINCT site_id, date, labeled_target FROM training_table)
