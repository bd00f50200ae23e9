-- City changes between consecutive searches of a refinement journey (gaps of at most 10 minutes).
WITH s AS (
    SELECT DISTINCT search_id, user_name, device_id, ts, city_id,
           CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END AS booked
    FROM search_log WHERE user_name IS NOT NULL AND ts IS NOT NULL
), g AS (
    SELECT *, lag(city_id) OVER w AS prev_city,
           CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS st
    FROM s WINDOW w AS (PARTITION BY user_name, device_id ORDER BY ts, search_id)
), j AS (
    SELECT *, sum(st) OVER (PARTITION BY user_name, device_id ORDER BY ts, search_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS jn
    FROM g
), o AS (
    SELECT user_name, device_id, jn, last(booked ORDER BY ts, search_id) AS journey_booked FROM j GROUP BY 1, 2, 3
)
SELECT j.prev_city AS from_city_id, j.city_id AS to_city_id, count(*) AS switches,
       count(DISTINCT CASE WHEN o.journey_booked = 1 THEN row(user_name, device_id, jn) END) AS booked_journeys
FROM j JOIN o USING (user_name, device_id, jn)
WHERE j.st = 0 AND j.prev_city IS NOT NULL AND j.city_id IS NOT NULL AND j.prev_city <> j.city_id
GROUP BY 1, 2
