-- uses: daily_peak_generation
SELECT site_id, date, (row_number() OVER (PARTITION BY site_id ORDER BY date))::INT AS day_no, peak_w
FROM daily_peak_generation
QUALIFY day_no <= 92
