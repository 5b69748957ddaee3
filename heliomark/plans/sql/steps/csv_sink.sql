-- What reads back from the files is what was written.
-- uses: label_by_peak_fraction
SELECT * FROM label_by_peak_fraction
