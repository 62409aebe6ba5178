SELECT s.* FROM silver s JOIN landed_files USING (source_file)
QUALIFY rank() OVER (
  PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
  ORDER BY landed_at DESC, source_file DESC) = 1
