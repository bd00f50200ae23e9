WITH s AS (SELECT DISTINCT search_id, user_name, ts, city_id, check_in, bounced_at
           FROM search_log WHERE user_name IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT DISTINCT booking_id, user_name, ts FROM booking_log WHERE ts IS NOT NULL),
prior_s AS (SELECT a.search_id, count(*) AS n, count(*) FILTER (WHERE p.city_id = a.city_id) AS n_city, max(p.ts) AS last_ts
            FROM s a JOIN s p ON p.user_name = a.user_name AND p.ts < a.ts GROUP BY 1),
prior_b AS (SELECT a.search_id, count(*) AS n, max(p.ts) AS last_ts
            FROM s a JOIN b p ON p.user_name = a.user_name AND p.ts < a.ts GROUP BY 1)
SELECT s.search_id, s.user_name, s.ts,
       coalesce(prior_s.n, 0) AS prior_searches, coalesce(prior_b.n, 0) AS prior_bookings,
       coalesce(prior_s.n_city, 0) AS prior_city_searches,
       date_diff('day', prior_s.last_ts::DATE, s.ts::DATE) AS days_since_search,
       date_diff('day', prior_b.last_ts::DATE, s.ts::DATE) AS days_since_booking,
       CASE WHEN coalesce(prior_b.n, 0) >= 5 THEN 'Gold' WHEN prior_b.n IN (3, 4) THEN 'Silver'
            WHEN prior_b.n = 1 THEN 'Bronze' ELSE 'New' END AS loyalty_bucket,
       date_diff('day', s.ts::DATE, s.check_in) AS lead,
       CASE WHEN s.bounced_at = 0 THEN 1 ELSE 0 END AS booked
FROM s LEFT JOIN prior_s USING (search_id) LEFT JOIN prior_b USING (search_id)
