-- uses: counted_readings
SELECT site_id, max(pv_all) AS site_peak, 0.3::DOUBLE * max(pv_all) AS threshold FROM counted_readings GROUP BY ALL
