-- Per session key and search instant: searches and distinct city names.
WITH k AS (
    SELECT DISTINCT search_id, user_name, ts, check_in, city_name, city_id, bounced_at,
           user_name || '#' || strftime(ts, '%Y-%m-%d') || '#' || strftime(check_in, '%Y-%m-%d') AS session_key,
           CAST(check_in - CAST(ts AS DATE) AS INTEGER) AS lead
    FROM search_log
)
SELECT session_key, ts, count(*) AS total_search, count(DISTINCT city_name) AS city_search
FROM k WHERE session_key IS NOT NULL GROUP BY session_key, ts
