SELECT 'Fact trips without time reference' AS check_type,
  CAST(count(*) AS BIGINT) AS invalid_records FROM fact f WHERE NOT EXISTS (SELECT 1 FROM d_time d WHERE d.time_id = f.time_id)
UNION ALL SELECT 'Fact trips without vendor reference',
  CAST(count(*) AS BIGINT) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM d_vendor d WHERE d.vendor_id = f.vendor_id)
UNION ALL SELECT 'Fact trips without payment type reference',
  CAST(count(*) AS BIGINT) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM d_payment_type d WHERE d.payment_type_id = f.payment_type_id)
