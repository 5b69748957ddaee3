-- uses: sum_channels, export_generation
SELECT *, 'table' AS source FROM sum_channels
UNION ALL
SELECT *, 'export' FROM export_generation
