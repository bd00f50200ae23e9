-- Distinct (user, loyalty tier, first booking) of the profile.
WITH p AS (
WITH s AS (
    SELECT user_name, count(DISTINCT search_id) AS num_searches
    FROM search_log WHERE user_name IS NOT NULL GROUP BY user_name
), b AS (
    SELECT user_name, count(DISTINCT booking_id) AS num_txn,
           min(ts) AS first_txn_date, max(ts) AS last_txn_date
    FROM booking_log GROUP BY user_name
), j AS (
    SELECT s.user_name, s.num_searches, b.num_txn, b.first_txn_date, b.last_txn_date,
           CAST(DATE '2026-01-01' - CAST(b.first_txn_date AS DATE) AS INTEGER) AS recency,
           CAST(CAST(b.last_txn_date AS DATE) - CAST(b.first_txn_date AS DATE) AS DOUBLE)
               / NULLIF(b.num_txn - 1, 0) AS adgbt
    FROM s LEFT JOIN b ON s.user_name = b.user_name
)
SELECT user_name, num_searches, num_txn, first_txn_date, recency, last_txn_date, adgbt,
       recency / NULLIF(adgbt, 0) AS inactivity_ratio,
       CASE WHEN num_txn >= 5 THEN 'Gold' WHEN num_txn BETWEEN 3 AND 4 THEN 'Silver'
            WHEN num_txn = 1 THEN 'Bronze' ELSE 'New' END AS loyalty_bucket
FROM j
)
SELECT DISTINCT user_name, loyalty_bucket, first_txn_date FROM p WHERE user_name IS NOT NULL
