-- uses: project_columns
SELECT *, issue_time::DATE AS anchor_date
FROM project_columns
WHERE issue_time::TIME >= '06:45' AND issue_time::TIME < '06:50'
