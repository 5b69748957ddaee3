-- uses: drop_incomplete
SELECT site_id, utc_time, dates, coalesce(COLUMNS(* EXCLUDE (site_id, utc_time, dates)), 0) FROM drop_incomplete
