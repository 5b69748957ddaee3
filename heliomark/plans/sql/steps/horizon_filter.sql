-- uses: project_columns
SELECT * FROM project_columns WHERE forecasttimeoffset BETWEEN 10 AND 1445
