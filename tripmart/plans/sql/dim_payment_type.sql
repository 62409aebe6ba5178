SELECT * FROM d_payment_type
