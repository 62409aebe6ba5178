, counts AS (
  SELECT CAST((SELECT count(*) FROM bronze) AS BIGINT) AS total_bronze,
         CAST((SELECT count(*) FROM silver) AS BIGINT) AS total_silver,
         CAST((SELECT count(DISTINCT source_file) FROM bronze) AS BIGINT) AS files_count)
SELECT total_bronze, total_silver, files_count, total_bronze - total_silver AS records_lost,
  CASE WHEN total_bronze = 0 THEN NULL ELSE
    CAST(CAST(sign(total_bronze - total_silver) * ((abs(total_bronze - total_silver) * 20000 + total_bronze) // (2 * total_bronze)) AS DECIMAL(27,0)) * 0.01 AS DECIMAL(27,2)) END AS loss_percentage,
  total_bronze - total_silver = 0 AS no_data_loss
FROM counts
