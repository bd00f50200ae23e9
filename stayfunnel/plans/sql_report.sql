WITH users AS (SELECT DISTINCT user_name FROM search_log WHERE user_name IS NOT NULL),
n AS (SELECT u.user_name, count(DISTINCT b.booking_id) AS bookings
      FROM users u LEFT JOIN booking_log b ON b.user_name = u.user_name GROUP BY ALL),
tiers AS (SELECT user_name, CASE WHEN bookings >= 5 THEN 'Gold' WHEN bookings IN (3, 4) THEN 'Silver' WHEN bookings = 1 THEN 'Bronze' ELSE 'New' END AS loyalty_bucket FROM n),
s AS (SELECT DISTINCT search_id, user_name, check_in - ts::DATE AS lead FROM search_log WHERE user_name IS NOT NULL)
SELECT loyalty_bucket, count(DISTINCT user_name) AS users, count(search_id) AS searches, avg(lead) AS mean_lead
FROM tiers JOIN s USING (user_name) GROUP BY loyalty_bucket
