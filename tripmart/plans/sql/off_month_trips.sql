SELECT source_file, substr(file_version, 1, 7) AS file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
  CAST(count(*) AS BIGINT) AS trips
FROM silver
WHERE regexp_matches(file_version, '^[0-9]{4}-[0-9]{2}') AND strftime(tpep_pickup_datetime, '%Y-%m') <> substr(file_version, 1, 7)
GROUP BY 1, 2, 3
