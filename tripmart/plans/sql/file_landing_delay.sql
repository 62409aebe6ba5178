, per_file AS (SELECT source_file, count(*) AS n FROM bronze GROUP BY 1),
files AS (
  SELECT source_file, regexp_extract(source_file, 'yellow_tripdata_(.*)\.csv', 1) AS file_version, landed_at
  FROM landed_files)
SELECT f.source_file, f.file_version, f.landed_at,
  CASE WHEN regexp_matches(f.file_version, '^[0-9]{4}-[0-9]{2}') THEN
    (epoch(f.landed_at) - epoch(CAST(TRY_CAST(substr(f.file_version, 1, 7) || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400.0
  END AS delay_days,
  CAST(COALESCE(p.n, 0) AS BIGINT) AS rows
FROM files f LEFT JOIN per_file p ON f.source_file = p.source_file
ORDER BY f.landed_at, f.source_file
