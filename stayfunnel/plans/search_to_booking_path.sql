WITH s AS (SELECT DISTINCT search_id, user_name, city_id, ts FROM search_log WHERE ts IS NOT NULL),
b AS (SELECT DISTINCT booking_id, search_id, user_name, city_id, created_at
      FROM booking_log JOIN (SELECT DISTINCT * FROM booking_times WHERE created_at IS NOT NULL) USING (booking_id)),
seen AS (SELECT b.booking_id, count(*) AS n, min(s.ts) AS first_ts
         FROM b JOIN s ON s.user_name = b.user_name AND s.city_id = b.city_id AND s.ts <= b.created_at GROUP BY 1)
SELECT b.booking_id, b.created_at, (epoch_us(b.created_at) - epoch_us(own.ts)) / 1e6 AS latency_seconds,
       coalesce(seen.n, 0) AS city_searches, seen.first_ts AS first_search_ts
FROM b LEFT JOIN s own ON own.search_id = b.search_id LEFT JOIN seen ON seen.booking_id = b.booking_id
