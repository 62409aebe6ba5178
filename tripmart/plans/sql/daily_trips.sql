SELECT make_date(t.year, t.month, t.day) AS pickup_date, CAST(count(*) AS BIGINT) AS trips,
  avg(f.trip_distance) AS avg_distance, avg(f.total_amount) AS avg_revenue
FROM fact f JOIN d_time t ON f.time_id = t.time_id
GROUP BY t.year, t.month, t.day ORDER BY 1
