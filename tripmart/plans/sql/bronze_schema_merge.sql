SELECT *, CAST(NULL AS VARCHAR) AS meter_model FROM bronze
