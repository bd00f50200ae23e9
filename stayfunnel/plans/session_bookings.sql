-- Each session with its bookings (nightly price, hotel key); one empty row without.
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
), bk AS (
    SELECT DISTINCT booking_id,
           user_name || '#' || strftime(ts, '%Y-%m-%d') || '#' || strftime(check_in, '%Y-%m-%d') AS session_key,
           city_id || '_' || hotel_name AS hotel_key,
           CAST(CASE WHEN regexp_matches(trim(booking_amount), '^[+-]?[0-9]+(\.[0-9]+)?$')
                     THEN CAST(trunc(CAST(trim(booking_amount) AS DOUBLE)) AS INTEGER) END AS DOUBLE)
               / NULLIF(room_nights, 0) AS nightly_price
    FROM booking_log
)
SELECT s.session_key, s.user_name, bk.booking_id, bk.hotel_key, bk.nightly_price
FROM sess s LEFT JOIN bk ON s.session_key = bk.session_key
