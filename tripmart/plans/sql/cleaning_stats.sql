SELECT CAST((SELECT count(*) FROM bronze) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM silver) AS BIGINT) AS rows_after,
       CAST((SELECT count(*) FROM bronze) - (SELECT count(*) FROM silver) AS BIGINT) AS rows_removed
