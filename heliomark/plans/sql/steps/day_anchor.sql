-- uses: distinct_days
SELECT *, date + TIME '07:00' AS anchor_time FROM distinct_days
