-- Sessions by total distinct searches, and how many ended without a booking.
WITH k AS (
    SELECT DISTINCT search_id, bounced_at,
           user_name || '#' || strftime(ts, '%Y-%m-%d') || '#' || strftime(check_in, '%Y-%m-%d') AS session_key
    FROM search_log
), s AS (
    SELECT session_key, count(*) AS searches, max(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) AS txn
    FROM k WHERE session_key IS NOT NULL GROUP BY session_key
)
SELECT searches, count(*) AS sessions, sum(CASE WHEN txn = 0 THEN 1 ELSE 0 END) AS abandoned,
       sum(CASE WHEN txn = 0 THEN 1 ELSE 0 END) / count(*) AS abandon_rate
FROM s GROUP BY searches
