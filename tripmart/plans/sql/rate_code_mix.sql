SELECT RatecodeID AS rate_code, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS trips,
  avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM silver GROUP BY 1, 2
