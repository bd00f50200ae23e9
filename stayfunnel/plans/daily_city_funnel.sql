-- Per city and day: searches, booked searches, searchers, bookings and revenue.
WITH s AS (
    SELECT city_id, CAST(ts AS DATE) AS day, count(*) AS searches,
           sum(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) AS booked_searches,
           count(DISTINCT user_name) AS searchers
    FROM (SELECT DISTINCT search_id, city_id, ts, bounced_at, user_name FROM search_log
          WHERE ts IS NOT NULL AND city_id IS NOT NULL) x
    GROUP BY 1, 2
), b AS (
    SELECT city_id, CAST(ts AS DATE) AS day, count(*) AS bookings, coalesce(sum(amount), 0) AS revenue
    FROM (SELECT DISTINCT booking_id, city_id, ts, CASE WHEN regexp_matches(trim(booking_amount), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trunc(CAST(trim(booking_amount) AS DOUBLE)) AS INTEGER) END AS amount FROM booking_log
          WHERE ts IS NOT NULL AND city_id IS NOT NULL) y
    GROUP BY 1, 2
)
SELECT coalesce(s.city_id, b.city_id) AS city_id, coalesce(s.day, b.day) AS day,
       coalesce(s.searches, 0) AS searches, coalesce(s.booked_searches, 0) AS booked_searches,
       coalesce(s.searchers, 0) AS searchers, coalesce(b.bookings, 0) AS bookings,
       CAST(coalesce(b.revenue, 0) AS BIGINT) AS revenue
FROM s FULL JOIN b ON s.city_id = b.city_id AND s.day = b.day
