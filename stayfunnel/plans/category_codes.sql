-- Frequency-ordered codes of the five categorical features, counted after earlier columns drop NULL rows.
WITH sf AS (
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
), hm AS (
    SELECT DISTINCT city_id || '_' || hotel_name AS hotel_key, hotel_name, city_id, city_name
    FROM hotel_map WHERE city_id IS NOT NULL AND hotel_name IS NOT NULL
), cat AS (
    SELECT hm.hotel_key, max(hm.hotel_name) AS hotel_name, max(hm.city_id) AS city_id,
           max(hm.city_name) AS city_name, max(cm.city_type) AS city_type
    FROM hm JOIN city_master cm ON hm.city_id = cm.city_id GROUP BY hm.hotel_key
), fav AS (
    SELECT user_name, city_id, city_name FROM (
        SELECT user_name, city_id, city_name,
               row_number() OVER (PARTITION BY user_name
                                  ORDER BY city_id DESC NULLS LAST, city_name ASC NULLS LAST) AS rn
        FROM search_log WHERE bounced_at = 0 AND user_name IS NOT NULL) x
    WHERE rn = 1
),
p AS (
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
), seg AS (
    SELECT user_name, loyalty_bucket,
           CASE WHEN inactivity_ratio IS NULL THEN 'Not_Available'
                WHEN inactivity_ratio > 1 THEN 'very_low'
                WHEN inactivity_ratio BETWEEN 0.76 AND 1 THEN 'low'
                WHEN inactivity_ratio BETWEEN 0.51 AND 0.75 THEN 'mid'
                WHEN inactivity_ratio BETWEEN 0.26 AND 0.5 THEN 'high'
                WHEN inactivity_ratio BETWEEN 0 AND 0.25 THEN 'very_high' END AS activity
    FROM p WHERE user_name IS NOT NULL
)
SELECT s.user_name, s.session_key,
       CASE WHEN s.ap_period = 0 THEN '0' WHEN s.ap_period = 1 THEN '1'
            WHEN s.ap_period BETWEEN 2 AND 5 THEN '2-5' WHEN s.ap_period BETWEEN 6 AND 10 THEN '6-10'
            WHEN s.ap_period BETWEEN 11 AND 30 THEN '11-30' WHEN s.ap_period BETWEEN 31 AND 60 THEN '31-60'
            WHEN s.ap_period > 60 THEN '>60' END AS ap_bucket,
       coalesce(cat.city_type, 'NA') AS city_type,
       CASE WHEN bk.nightly_price IS NULL THEN 'NA'
            WHEN bk.nightly_price BETWEEN 0 AND 1000 THEN '0-1000'
            WHEN bk.nightly_price BETWEEN 1001 AND 2000 THEN '1001-2000'
            WHEN bk.nightly_price BETWEEN 2001 AND 5000 THEN '2001-5000'
            WHEN bk.nightly_price > 5000 THEN '>5000' END AS asp_bucket,
       coalesce(seg.loyalty_bucket, 'NA') AS loyalty_bucket,
       s.txn, s.searches,
       CASE WHEN cat.city_id = fav.city_id THEN 1 ELSE 0 END AS fav_city,
       s.city_search, seg.activity,
       CASE WHEN s.txn > 0 THEN 1 ELSE 0 END AS pscore
FROM sess s
LEFT JOIN bk ON s.session_key = bk.session_key
LEFT JOIN cat ON bk.hotel_key = cat.hotel_key
LEFT JOIN seg ON s.user_name = seg.user_name
LEFT JOIN fav ON s.user_name = fav.user_name
), codes_in AS (
    SELECT 'ap_bucket' AS column_name, ap_bucket AS value FROM sf WHERE ap_bucket IS NOT NULL
    UNION ALL SELECT 'asp_bucket', asp_bucket FROM sf WHERE ap_bucket IS NOT NULL AND asp_bucket IS NOT NULL
    UNION ALL SELECT 'city_type', city_type FROM sf
        WHERE ap_bucket IS NOT NULL AND asp_bucket IS NOT NULL AND city_type IS NOT NULL
    UNION ALL SELECT 'loyalty_bucket', loyalty_bucket FROM sf
        WHERE ap_bucket IS NOT NULL AND asp_bucket IS NOT NULL AND city_type IS NOT NULL AND loyalty_bucket IS NOT NULL
    UNION ALL SELECT 'activity', activity FROM sf
        WHERE ap_bucket IS NOT NULL AND asp_bucket IS NOT NULL AND city_type IS NOT NULL AND loyalty_bucket IS NOT NULL
          AND activity IS NOT NULL
), codes AS (
    SELECT column_name, value, count(*) AS rows,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS DOUBLE) AS code
    FROM codes_in GROUP BY column_name, value
)
SELECT column_name, value, rows, code FROM codes
