, expected AS (
  SELECT ['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
    'pickup_longitude', 'pickup_latitude', 'RatecodeID', 'store_and_fwd_flag', 'dropoff_longitude', 'dropoff_latitude',
    'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge',
    'total_amount'] AS exp),
norm AS (
  SELECT source_file, header, exp, list_transform(exp, lambda e: lower(e)) AS exp_lower,
         list_transform(header, lambda h: lower(trim(h))) AS hdr_lower
  FROM landed_files, expected),
checked AS (
  SELECT source_file, header, exp, exp_lower, hdr_lower,
    list_filter(exp, lambda e: NOT list_contains(hdr_lower, lower(e))) AS missing_columns,
    list_filter(header, lambda h: NOT list_contains(exp_lower, lower(trim(h)))) AS extra_columns,
    list_filter(list_transform(hdr_lower, lambda h: list_position(exp_lower, h)), lambda p: p IS NOT NULL AND p > 0) AS positions
  FROM norm)
SELECT source_file, regexp_extract(source_file, 'yellow_tripdata_(.*)\.csv', 1) AS file_version,
  missing_columns, extra_columns,
  positions = list_sort(positions) AS same_order,
  len(list_filter(header, lambda h: list_contains(exp_lower, lower(trim(h))) AND NOT list_contains(exp, trim(h)))) > 0 AS case_differs,
  len(missing_columns) = 0 AND len(list_distinct(hdr_lower)) = len(header) AS loadable
FROM checked
