-- uses: label_by_peak_fraction
SELECT site_id, date FROM label_by_peak_fraction
