-- Hotels matched to cities by name; a shared name matches every such city.
WITH hm AS (
    SELECT DISTINCT city_id || '_' || hotel_name AS hotel_key, hotel_name, city_id, city_name
    FROM hotel_map WHERE city_id IS NOT NULL AND hotel_name IS NOT NULL
)
SELECT hm.hotel_key, max(hm.hotel_name) AS hotel_name, max(hm.city_id) AS city_id,
       cm.city_id AS matched_city_id, max(cm.city_type) AS city_type
FROM hm JOIN city_master cm ON hm.city_name = cm.city_name
GROUP BY hm.hotel_key, cm.city_id
