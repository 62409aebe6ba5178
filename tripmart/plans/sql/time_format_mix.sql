, vals AS (
  SELECT source_file, 'tpep_pickup_datetime' AS column_name, tpep_pickup_datetime AS v FROM bronze
  UNION ALL SELECT source_file, 'tpep_dropoff_datetime', tpep_dropoff_datetime FROM bronze),
classed AS (
  SELECT source_file, column_name,
    CASE WHEN v IS NULL THEN 'null'
      WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'datetime'
      WHEN regexp_full_match(v, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(v, '%m/%d/%Y %H:%M:%S') IS NOT NULL THEN 'us_datetime'
      WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL THEN 'date'
      ELSE 'unreadable' END AS text_format
  FROM vals)
SELECT source_file, column_name, text_format, CAST(count(*) AS BIGINT) AS value_count FROM classed GROUP BY 1, 2, 3
