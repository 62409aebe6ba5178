, per AS (SELECT tpep_pickup_datetime AS pickup, CAST(count(*) AS BIGINT) AS trips FROM silver GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup ASC) AS INTEGER) AS rank, pickup, trips
FROM per ORDER BY trips DESC, pickup ASC LIMIT 10
