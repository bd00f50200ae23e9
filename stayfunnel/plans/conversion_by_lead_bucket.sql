-- Session booking rate by lead-time band ('negative' for past check-ins).
WITH k AS (
    SELECT DISTINCT search_id, user_name, ts, check_in, city_name, city_id, bounced_at,
           user_name || '#' || strftime(ts, '%Y-%m-%d') || '#' || strftime(check_in, '%Y-%m-%d') AS session_key,
           CAST(check_in - CAST(ts AS DATE) AS INTEGER) AS lead
    FROM search_log
), i AS (
    SELECT session_key, user_name, ts, lead, count(*) AS total_search,
           count(DISTINCT city_name) AS city_search,
           max(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) AS txn_tag
    FROM k WHERE session_key IS NOT NULL GROUP BY session_key, user_name, ts, lead
), sess AS (
    SELECT user_name, session_key, max(city_search) AS city_search, max(lead) AS ap_period,
           max(ts) AS last_search_ts, max(txn_tag) AS txn, max(total_search) AS searches
    FROM i GROUP BY session_key, user_name
)
SELECT CASE WHEN ap_period = 0 THEN '0' WHEN ap_period = 1 THEN '1'
            WHEN ap_period BETWEEN 2 AND 5 THEN '2-5' WHEN ap_period BETWEEN 6 AND 10 THEN '6-10'
            WHEN ap_period BETWEEN 11 AND 30 THEN '11-30' WHEN ap_period BETWEEN 31 AND 60 THEN '31-60'
            WHEN ap_period > 60 THEN '>60' WHEN ap_period < 0 THEN 'negative' END AS ap_bucket,
       count(*) AS sessions, sum(txn) AS booked, sum(txn) / count(*) AS rate
FROM sess GROUP BY 1
