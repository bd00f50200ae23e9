-- Sessions with whole-session search and distinct-city totals.
WITH k AS (
    SELECT DISTINCT search_id, user_name, ts, check_in, city_name, city_id, bounced_at,
           user_name || '#' || strftime(ts, '%Y-%m-%d') || '#' || strftime(check_in, '%Y-%m-%d') AS session_key,
           CAST(check_in - CAST(ts AS DATE) AS INTEGER) AS lead
    FROM search_log
)
SELECT user_name, session_key, count(DISTINCT city_name) AS city_search, max(lead) AS ap_period,
       max(ts) AS last_search_ts, max(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) AS txn,
       count(*) AS searches
FROM k WHERE session_key IS NOT NULL GROUP BY session_key, user_name
