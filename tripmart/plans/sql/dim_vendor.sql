SELECT * FROM d_vendor
