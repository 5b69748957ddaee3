-- uses: date_range_filter
SELECT * FROM date_range_filter WHERE dates::TIME >= '11:00' AND dates::TIME < '17:00'
