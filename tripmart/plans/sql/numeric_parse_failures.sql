, vals AS (
  SELECT source_file, unnest(['passenger_count', 'RatecodeID', 'payment_type', 'trip_distance', 'fare_amount', 'extra',
    'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount']) AS column_name,
    unnest([passenger_count, RatecodeID, payment_type, trip_distance, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount]) AS v
  FROM bronze)
SELECT source_file, column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count_if(COALESCE(v IS NULL, false)) AS BIGINT) AS null_values,
  CAST(count_if(COALESCE(v IS NOT NULL AND NOT regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?'), false)) AS BIGINT) AS invalid_values
FROM vals GROUP BY 1, 2
