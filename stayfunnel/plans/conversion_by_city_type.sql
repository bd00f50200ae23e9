-- Search booking rate and searchers by city type ('NA' when unknown).
WITH s AS (SELECT DISTINCT search_id, city_id, bounced_at, user_name FROM search_log)
SELECT coalesce(c.city_type, 'NA') AS city_type, count(*) AS searches,
       sum(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) AS booked,
       sum(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) / count(*) AS rate,
       count(DISTINCT user_name) AS searchers
FROM s LEFT JOIN (SELECT DISTINCT city_id, city_type FROM city_master) c ON s.city_id = c.city_id
GROUP BY 1
