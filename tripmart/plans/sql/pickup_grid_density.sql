, placed AS (
  SELECT CAST(pickup_latitude AS DECIMAL(10,2)) AS lat, CAST(pickup_longitude AS DECIMAL(10,2)) AS lon, total_amount
  FROM fact
  WHERE regexp_full_match(pickup_latitude, '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(pickup_longitude, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(pickup_latitude AS DECIMAL(10,6)) IS NOT NULL
    AND TRY_CAST(pickup_longitude AS DECIMAL(10,6)) IS NOT NULL
    AND TRY_CAST(pickup_latitude AS DECIMAL(10,6)) <> 0
    AND TRY_CAST(pickup_longitude AS DECIMAL(10,6)) <> 0)
SELECT CAST(lat AS DOUBLE) AS cell_lat, CAST(lon AS DOUBLE) AS cell_lon,
  CAST(count(*) AS BIGINT) AS trips, avg(total_amount) AS avg_amount
FROM placed GROUP BY 1, 2 ORDER BY trips DESC, cell_lat, cell_lon
