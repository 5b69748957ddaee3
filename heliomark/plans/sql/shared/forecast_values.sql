-- One row per forecast and measure.
-- uses: timed_forecasts
SELECT *
FROM timed_forecasts
UNPIVOT INCLUDE NULLS (
    value FOR measure IN (air_temp, cloud_opacity, dhi, dni, dni10, dni90, ebh, ghi, ghi10, ghi90)
)
