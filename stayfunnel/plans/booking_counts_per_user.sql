-- Distinct bookings per user name.
SELECT user_name, count(DISTINCT booking_id) AS num_txn FROM booking_log GROUP BY user_name
