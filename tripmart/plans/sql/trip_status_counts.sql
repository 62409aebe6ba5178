, per AS (SELECT trip_status, CAST(count(*) AS BIGINT) AS trips FROM silver GROUP BY trip_status),
tot AS (SELECT CAST(count(*) AS BIGINT) AS total FROM silver)
SELECT trip_status, trips, CAST(CAST((trips * 20000 + total) // (2 * total) AS DECIMAL(27,0)) * 0.01 AS DECIMAL(27,2)) AS share_pct
FROM per, tot
