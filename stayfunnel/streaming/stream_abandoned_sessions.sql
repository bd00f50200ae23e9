WITH s AS (SELECT DISTINCT search_id, user_name, device_id, ts, city_id, bounced_at FROM search_log WHERE user_name IS NOT NULL AND ts IS NOT NULL),
gaps AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTES, TRUE) AS opens FROM s WINDOW w AS (PARTITION BY user_name, device_id ORDER BY ts, search_id)),
v AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name, device_id ORDER BY ts, search_id) AS visit FROM gaps)
SELECT user_name, device_id, min(ts) AS started_at, max(ts) AS last_search_at, count(*) AS searches,
       (SELECT l.city_id FROM v l WHERE l.user_name = v.user_name AND l.device_id = v.device_id AND l.visit = v.visit ORDER BY l.ts DESC, l.search_id DESC LIMIT 1) AS last_city_id
FROM v GROUP BY user_name, device_id, visit HAVING count(*) FILTER (bounced_at = 0) = 0
