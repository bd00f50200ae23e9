-- Each user's bookings at their latest non-NULL timestamp, ties kept.
SELECT DISTINCT b.user_name, b.booking_id, b.ts AS last_txn_date
FROM booking_log b
JOIN (SELECT user_name, max(ts) AS m FROM booking_log GROUP BY user_name) x
  ON b.user_name = x.user_name AND b.ts = x.m
