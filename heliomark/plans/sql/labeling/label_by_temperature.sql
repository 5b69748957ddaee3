-- uses: label_by_temperature_position, label_by_temperature_date
SELECT *, 'position' AS alignment FROM label_by_temperature_position
UNION ALL
SELECT *, 'date' FROM label_by_temperature_date
