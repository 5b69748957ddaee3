-- uses: readings
SELECT * EXCLUDE (received_at, pv_all)
FROM readings
WHERE utc_time >= '2022-02-12' AND utc_time < timezone('UTC', now())
