, per_file AS (
  SELECT source_file, CAST(count(*) AS BIGINT) AS bronze_rows,
    CAST(count_if(COALESCE(reject_reason = 'pickup_time', false)) AS BIGINT) AS rejected_pickup_time,
    CAST(count_if(COALESCE(reject_reason = 'dropoff_time', false)) AS BIGINT) AS rejected_dropoff_time,
    CAST(count_if(COALESCE(reject_reason = 'distance', false)) AS BIGINT) AS rejected_distance,
    CAST(count_if(COALESCE(reject_reason = 'fare', false)) AS BIGINT) AS rejected_fare,
    CAST(count_if(COALESCE(reject_reason = 'total', false)) AS BIGINT) AS rejected_total,
    CAST(count_if(COALESCE(reject_reason = 'passengers', false)) AS BIGINT) AS rejected_passengers,
    CAST(count_if(COALESCE(reject_reason IS NULL, false)) AS BIGINT) AS passing
  FROM reasoned GROUP BY source_file),
kept AS (SELECT source_file, CAST(count(*) AS BIGINT) AS silver_rows FROM silver GROUP BY source_file)
SELECT p.source_file, bronze_rows, rejected_pickup_time, rejected_dropoff_time, rejected_distance, rejected_fare,
  rejected_total, rejected_passengers, passing - COALESCE(silver_rows, 0) AS duplicates_removed,
  COALESCE(silver_rows, 0) AS silver_rows
FROM per_file p LEFT JOIN kept k ON p.source_file = k.source_file
