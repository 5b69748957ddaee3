-- uses: timed_forecasts
SELECT site_id, issue_time, forecasttimeoffset, received_at,
    concat_ws(
        ',',
        if(coalesce(forecasttimeoffset, -1) < 0, 'bad_lead', NULL),
        if(
            (air_temp + cloud_opacity + dhi + dni + dni10 + dni90 + ebh + ghi + ghi10 + ghi90) IS NULL,
            'missing_measure', NULL
        ),
        if(cloud_opacity < 0 OR cloud_opacity > 100, 'cloud_range', NULL),
        if(least(dhi, dni, dni10, dni90, ebh, ghi, ghi10, ghi90) < 0, 'negative_irradiance', NULL),
        if(ghi10 > ghi OR ghi > ghi90 OR dni10 > dni OR dni > dni90, 'band_order', NULL)
    ) AS reasons
FROM timed_forecasts
WHERE reasons <> ''
