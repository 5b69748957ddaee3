-- uses: label_by_peak_fraction
SELECT site_id, date, mean_mid_day, pv_labeled::DOUBLE AS labeled_target FROM label_by_peak_fraction
