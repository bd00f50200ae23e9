-- Per session key, search instant and lead: searches and whether any booked.
WITH k AS (
    SELECT DISTINCT search_id, user_name, ts, check_in, city_name, city_id, bounced_at,
           user_name || '#' || strftime(ts, '%Y-%m-%d') || '#' || strftime(check_in, '%Y-%m-%d') AS session_key,
           CAST(check_in - CAST(ts AS DATE) AS INTEGER) AS lead
    FROM search_log
)
SELECT session_key, ts, lead, count(*) AS total_search,
       max(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) AS txn_tag
FROM k WHERE session_key IS NOT NULL GROUP BY session_key, ts, lead
