, pairs AS (
  SELECT v.vendor_name, p.payment_type_name, CAST(count(*) AS BIGINT) AS trips
  FROM fact f JOIN d_vendor v ON f.vendor_id = v.vendor_id
  JOIN d_payment_type p ON f.payment_type_id = p.payment_type_id
  GROUP BY 1, 2),
vendors AS (SELECT vendor_name, sum(trips) AS vendor_trips FROM pairs GROUP BY 1)
SELECT vendor_name, payment_type_name, trips,
  CAST(CAST((trips * 20000 + vendor_trips) // (2 * vendor_trips) AS DECIMAL(27,0)) * 0.01 AS DECIMAL(27,2)) AS share_of_vendor_pct
FROM pairs JOIN vendors USING (vendor_name)
ORDER BY vendor_name, trips DESC, payment_type_name
