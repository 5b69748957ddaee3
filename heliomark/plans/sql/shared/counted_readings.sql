-- The complete readings of the local days that are labeled.
-- uses: readings
SELECT *, dates::DATE AS date
FROM readings
WHERE pv_all IS NOT NULL AND dates >= '2022-06-01' AND dates < '2023-08-30'
