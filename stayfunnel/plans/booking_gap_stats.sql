-- Per repeat booker: gaps between consecutive bookings in days.
WITH b AS (SELECT DISTINCT booking_id, user_name, ts FROM booking_log WHERE ts IS NOT NULL),
g AS (
    SELECT user_name, ts,
           CAST(ts AS DATE) - CAST(lag(ts) OVER (PARTITION BY user_name ORDER BY ts, booking_id) AS DATE) AS gap
    FROM b
)
SELECT user_name, count(gap) AS gaps,
       CAST(max(CAST(ts AS DATE)) - min(CAST(ts AS DATE)) AS DOUBLE) / count(gap) AS mean_gap,
       CAST(min(gap) AS INTEGER) AS min_gap, CAST(max(gap) AS INTEGER) AS max_gap
FROM g GROUP BY user_name HAVING count(*) >= 2
