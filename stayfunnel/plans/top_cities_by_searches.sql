-- The twenty most searched city ids with name, type and booking rate.
WITH s AS (SELECT DISTINCT search_id, city_id, bounced_at FROM search_log WHERE city_id IS NOT NULL),
c AS (
    SELECT city_id, count(*) AS searches, sum(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) AS booked
    FROM s GROUP BY city_id ORDER BY searches DESC, city_id LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY c.searches DESC, c.city_id) AS INTEGER) AS rank,
       c.city_id, m.city_name, m.city_type, c.searches, c.booked, c.booked / c.searches AS rate
FROM c LEFT JOIN (SELECT DISTINCT city_id, city_name, city_type FROM city_master) m ON c.city_id = m.city_id
