-- uses: observed_days, unpivot_months
WITH listed AS (
    SELECT site_id, temperature,
        strptime(if(month IN ('january', 'february'), '2023 ', '2022 ') || month, '%Y %B')::DATE AS first_day,
        first_day + position - 1 AS date
    FROM unpivot_months
    WHERE temperature IS NOT NULL AND date <= last_day(first_day)
)
SELECT site_id, date,
    coalesce(observed_days.temperature, listed.temperature) AS temperature,
    if(observed_days.temperature IS NULL, 'list', 'observed') AS source
FROM observed_days
FULL JOIN listed USING (site_id, date)
