, tot AS (SELECT CAST(count(*) AS BIGINT) AS total FROM fact),
per AS (
  SELECT p.payment_type_name, CAST(count(*) AS BIGINT) AS trip_count, avg(f.total_amount) AS avg_amount
  FROM fact f JOIN d_payment_type p ON f.payment_type_id = p.payment_type_id GROUP BY p.payment_type_name)
SELECT payment_type_name, trip_count,
  CAST(CAST((trip_count * 20000 + total) // (2 * total) AS DECIMAL(27,0)) * 0.01 AS DECIMAL(27,2)) AS percentage, avg_amount
FROM per, tot ORDER BY trip_count DESC
