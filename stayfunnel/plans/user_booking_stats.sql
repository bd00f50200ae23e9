-- Searching users with booking count and first/last booking time.
WITH s AS (
    SELECT user_name, count(DISTINCT search_id) AS num_searches
    FROM search_log WHERE user_name IS NOT NULL GROUP BY user_name
), b AS (
    SELECT user_name, count(DISTINCT booking_id) AS num_txn,
           min(ts) AS first_txn_date, max(ts) AS last_txn_date
    FROM booking_log GROUP BY user_name
)
SELECT s.user_name, s.num_searches, b.num_txn, b.first_txn_date, b.last_txn_date
FROM s LEFT JOIN b ON s.user_name = b.user_name
