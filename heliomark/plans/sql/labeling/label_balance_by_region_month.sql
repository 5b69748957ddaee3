-- uses: label_by_peak_fraction, site_facts
SELECT region_code, date_trunc('month', date)::DATE AS month_start,
    count(DISTINCT site_id) AS n_sites,
    count(*) AS n_days,
    count(*) FILTER (pv_labeled = '1') AS n_high,
    avg(pv_labeled::DOUBLE) AS high_share
FROM label_by_peak_fraction
JOIN site_facts USING (site_id)
GROUP BY ALL
