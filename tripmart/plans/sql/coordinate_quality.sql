, vals AS (
  SELECT source_file, 'pickup_longitude' AS column_name, pickup_longitude AS v FROM silver
  UNION ALL SELECT source_file, 'pickup_latitude', pickup_latitude FROM silver
  UNION ALL SELECT source_file, 'dropoff_longitude', dropoff_longitude FROM silver
  UNION ALL SELECT source_file, 'dropoff_latitude', dropoff_latitude FROM silver)
SELECT source_file, column_name,
  CASE WHEN v IS NULL THEN 'null'
       WHEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') AND CAST(v AS DOUBLE) = 0 THEN 'zero'
       WHEN NOT regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') THEN 'unreadable'
       ELSE 'valid' END AS quality,
  CAST(count(*) AS BIGINT) AS value_count
FROM vals GROUP BY 1, 2, 3
