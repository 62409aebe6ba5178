, per_trip AS MATERIALIZED (
  SELECT * EXCLUDE (source_file, file_version), list(DISTINCT source_file ORDER BY source_file) AS files,
         row_number() OVER () AS tid
  FROM silver GROUP BY ALL),
exploded AS (SELECT tid, unnest(files) AS f FROM per_trip)
SELECT a.f AS file_a, b.f AS file_b, CAST(count(*) AS BIGINT) AS shared_trips
FROM exploded a JOIN exploded b ON a.tid = b.tid AND a.f < b.f
GROUP BY 1, 2
