, prev AS (SELECT source_file, count(*) AS n FROM previous_bronze GROUP BY 1),
cur AS (SELECT source_file, count(*) AS n FROM bronze GROUP BY 1)
SELECT COALESCE(p.source_file, c.source_file) AS source_file, CAST(COALESCE(p.n, 0) AS BIGINT) AS previous_rows,
  CAST(COALESCE(c.n, 0) AS BIGINT) AS current_rows, CAST(COALESCE(c.n, 0) - COALESCE(p.n, 0) AS BIGINT) AS row_change
FROM prev p FULL OUTER JOIN cur c ON p.source_file = c.source_file
