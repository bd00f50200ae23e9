-- Hotels with their key and their city's type, matched to cities by id.
WITH hm AS (
    SELECT DISTINCT city_id || '_' || hotel_name AS hotel_key, hotel_name, city_id, city_name
    FROM hotel_map WHERE city_id IS NOT NULL AND hotel_name IS NOT NULL
), cat AS (
    SELECT hm.hotel_key, max(hm.hotel_name) AS hotel_name, max(hm.city_id) AS city_id,
           max(hm.city_name) AS city_name, max(cm.city_type) AS city_type
    FROM hm JOIN city_master cm ON hm.city_id = cm.city_id GROUP BY hm.hotel_key
)
SELECT hotel_key, hotel_name, city_id, city_name, city_type FROM cat
