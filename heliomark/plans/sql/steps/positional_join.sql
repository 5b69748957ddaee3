-- uses: slice_days, chained_temperatures
SELECT site_id, day_no, date, temperature FROM slice_days FULL JOIN chained_temperatures USING (site_id, day_no)
