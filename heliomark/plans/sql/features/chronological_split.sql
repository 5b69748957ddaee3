-- uses: training_table
SELECT site_id, date,
    (row_number() OVER (PARTITION BY site_id ORDER BY date))::INT AS day_no,
    if(day_no <= 85 * count(*) OVER (PARTITION BY site_id) // 100, 'train', 'test') AS by_fraction,
    if(day_no <= 149, 'train', 'test') AS by_count,
    labeled_target
FROM (SELECT DISTINCT site_id, date, labeled_target FROM training_table)
