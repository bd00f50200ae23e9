-- Refinement journeys: searches of one user and device with gaps of at most 10 minutes.
WITH s AS (
    SELECT DISTINCT search_id, user_name, device_id, ts, city_id,
           CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END AS booked
    FROM search_log WHERE user_name IS NOT NULL AND ts IS NOT NULL
), g AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS st
    FROM s WINDOW w AS (PARTITION BY user_name, device_id ORDER BY ts, search_id)
), j AS (
    SELECT *, sum(st) OVER (PARTITION BY user_name, device_id ORDER BY ts, search_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS jn
    FROM g
), r AS (
    SELECT *, row_number() OVER (PARTITION BY user_name, device_id, jn ORDER BY ts DESC, search_id DESC) AS back
    FROM j
)
SELECT user_name, device_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS steps,
       count(DISTINCT city_id) AS cities, max(booked) AS booked,
       max(CASE WHEN back = 1 THEN booked END) AS last_step_booked
FROM r GROUP BY user_name, device_id, jn HAVING count(*) >= 2
