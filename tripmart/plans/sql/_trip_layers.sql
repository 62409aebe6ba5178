-- Shared DuckDB layers over the landing tables raw_trips, landed_files and previous_bronze:
-- bronze, typed, silver, the three dimensions and the fact (trip_id left out: its values are free).
WITH bronze_numbered AS MATERIALIZED (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude,
         dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, source_file,
         regexp_extract(source_file, 'yellow_tripdata_(.*)\.csv', 1) AS file_version,
         row_number() OVER () AS _rid
  FROM raw_trips
),
bronze AS (SELECT * EXCLUDE (_rid) FROM bronze_numbered),
typed_numbered AS (
  SELECT VendorID,
    COALESCE(
      CASE WHEN regexp_full_match(tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(tpep_pickup_datetime, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(tpep_pickup_datetime, '%m/%d/%Y %H:%M:%S') END,
      CASE WHEN regexp_full_match(tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d') END
    ) AS tpep_pickup_datetime,
    COALESCE(
      CASE WHEN regexp_full_match(tpep_dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(tpep_dropoff_datetime, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(tpep_dropoff_datetime, '%m/%d/%Y %H:%M:%S') END,
      CASE WHEN regexp_full_match(tpep_dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(tpep_dropoff_datetime, '%Y-%m-%d') END
    ) AS tpep_dropoff_datetime,
    CASE WHEN regexp_full_match(passenger_count, '-?[0-9]+(\.[0-9]+)?') THEN CAST(passenger_count AS DOUBLE) ELSE 0.0 END AS passenger_count,
    CASE WHEN regexp_full_match(trip_distance, '-?[0-9]+(\.[0-9]+)?') THEN CAST(trip_distance AS DOUBLE) ELSE 0.0 END AS trip_distance,
    pickup_longitude, pickup_latitude,
    CASE WHEN regexp_full_match(RatecodeID, '-?[0-9]+(\.[0-9]+)?') THEN CAST(RatecodeID AS DOUBLE) ELSE 0.0 END AS RatecodeID,
    store_and_fwd_flag, dropoff_longitude, dropoff_latitude,
    CASE WHEN regexp_full_match(payment_type, '-?[0-9]+(\.[0-9]+)?') THEN CAST(payment_type AS DOUBLE) ELSE 0.0 END AS payment_type,
    CASE WHEN regexp_full_match(fare_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(fare_amount AS DOUBLE) ELSE 0.0 END AS fare_amount,
    CASE WHEN regexp_full_match(extra, '-?[0-9]+(\.[0-9]+)?') THEN CAST(extra AS DOUBLE) ELSE 0.0 END AS extra,
    CASE WHEN regexp_full_match(mta_tax, '-?[0-9]+(\.[0-9]+)?') THEN CAST(mta_tax AS DOUBLE) ELSE 0.0 END AS mta_tax,
    CASE WHEN regexp_full_match(tip_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(tip_amount AS DOUBLE) ELSE 0.0 END AS tip_amount,
    CASE WHEN regexp_full_match(tolls_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(tolls_amount AS DOUBLE) ELSE 0.0 END AS tolls_amount,
    CASE WHEN regexp_full_match(improvement_surcharge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(improvement_surcharge AS DOUBLE) ELSE 0.0 END AS improvement_surcharge,
    CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(total_amount AS DOUBLE) ELSE 0.0 END AS total_amount,
    source_file, file_version, _rid
  FROM bronze_numbered
),
typed AS (SELECT * EXCLUDE (_rid) FROM typed_numbered),
reasoned AS (
  SELECT *,
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'pickup_time'
         WHEN tpep_dropoff_datetime IS NULL THEN 'dropoff_time'
         WHEN NOT (trip_distance > 0 AND trip_distance < 100) THEN 'distance'
         WHEN NOT (fare_amount > 0 AND fare_amount < 500) THEN 'fare'
         WHEN NOT (total_amount > 0 AND total_amount < 1000) THEN 'total'
         WHEN NOT (passenger_count > 0 AND passenger_count <= 6) THEN 'passengers'
    END AS reject_reason
  FROM typed_numbered
),
deduped AS (
  SELECT DISTINCT * EXCLUDE (reject_reason, _rid) FROM reasoned WHERE reject_reason IS NULL
),
silver AS (
  SELECT *,
    round((epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60.0, 2) AS trip_duration_minutes,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CASE WHEN round((epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60.0, 2) > 180 THEN 'VERY_LONG'
         WHEN trip_distance < 1 THEN 'VERY_SHORT'
         WHEN total_amount > 200 THEN 'EXPENSIVE'
         ELSE 'NORMAL' END AS trip_status
  FROM deduped
),
d_time AS (
  SELECT ts AS "timestamp",
    CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
    CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
    CAST(quarter(ts) AS INTEGER) AS quarter, COALESCE(dayofweek(ts) IN (0, 6), false) AS is_weekend,
    CAST(epoch(ts) AS BIGINT) AS time_id
  FROM (SELECT DISTINCT tpep_pickup_datetime AS ts FROM silver)
),
d_vendor AS (
  SELECT vendor_id,
    CASE WHEN TRY_CAST(trim(vendor_id) AS DOUBLE) = 1 THEN 'Creative Mobile Technologies'
         WHEN TRY_CAST(trim(vendor_id) AS DOUBLE) = 2 THEN 'VeriFone Inc'
         ELSE 'Unknown' END AS vendor_name
  FROM (SELECT DISTINCT VendorID AS vendor_id FROM silver)
),
d_payment_type AS (
  SELECT payment_type_id,
    CASE payment_type_id WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Other' END AS payment_type_name
  FROM (SELECT DISTINCT payment_type AS payment_type_id FROM silver)
),
fact AS (
  SELECT CAST(epoch(tpep_pickup_datetime) AS BIGINT) AS time_id, VendorID AS vendor_id, payment_type AS payment_type_id,
    passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, trip_duration_minutes,
    trip_status, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
  FROM silver
)
