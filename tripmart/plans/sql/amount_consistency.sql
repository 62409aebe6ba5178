, gaps AS (
  SELECT source_file,
    abs(CAST(total_amount AS DECIMAL(38,2)) - (CAST(fare_amount AS DECIMAL(38,2)) + CAST(extra AS DECIMAL(38,2))
      + CAST(mta_tax AS DECIMAL(38,2)) + CAST(tip_amount AS DECIMAL(38,2)) + CAST(tolls_amount AS DECIMAL(38,2))
      + CAST(improvement_surcharge AS DECIMAL(38,2)))) AS gap
  FROM silver)
SELECT source_file, CAST(count(*) AS BIGINT) AS trips, CAST(count_if(COALESCE(gap >= 0.01, false)) AS BIGINT) AS inconsistent,
  COALESCE(CAST(max(gap) AS DOUBLE), 0.0) AS max_gap
FROM gaps GROUP BY source_file
