SELECT * FROM d_time
