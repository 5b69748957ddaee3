-- Each site's holidays, once.
-- uses: site_facts
SELECT DISTINCT site_id, holiday_date
FROM site_facts
JOIN holidays ON upper(trim(holidays.region_code, ' ')) = holiday_region
