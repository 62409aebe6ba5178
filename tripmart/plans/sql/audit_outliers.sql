SELECT 'Total Records' AS metric, CAST(count(*) AS BIGINT) AS value FROM fact
UNION ALL SELECT 'Records with Negative Amount', CAST(count_if(COALESCE(total_amount < 0, false)) AS BIGINT) FROM fact
UNION ALL SELECT 'Records with Zero Distance', CAST(count_if(COALESCE(trip_distance = 0, false)) AS BIGINT) FROM fact
UNION ALL SELECT 'Records with Excessive Duration (>6 hours)', CAST(count_if(COALESCE(trip_duration_minutes > 360, false)) AS BIGINT) FROM fact
UNION ALL SELECT 'Records with Excessive Amount (>$500)', CAST(count_if(COALESCE(total_amount > 500, false)) AS BIGINT) FROM fact
UNION ALL SELECT 'Null Values in Critical Columns',
  CAST(sum(CAST(passenger_count IS NULL AS INTEGER) + CAST(trip_distance IS NULL AS INTEGER) + CAST(total_amount IS NULL AS INTEGER)) AS BIGINT) FROM fact
