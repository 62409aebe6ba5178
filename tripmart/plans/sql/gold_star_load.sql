SELECT 'd_time' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM d_time
UNION ALL SELECT 'd_vendor', CAST(count(*) AS BIGINT) FROM d_vendor
UNION ALL SELECT 'd_payment_type', CAST(count(*) AS BIGINT) FROM d_payment_type
UNION ALL SELECT 'f_trips', CAST(count(*) AS BIGINT) FROM fact
