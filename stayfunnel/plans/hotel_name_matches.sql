WITH h AS (SELECT DISTINCT city_id, hotel_name FROM hotel_map WHERE city_id IS NOT NULL AND hotel_name IS NOT NULL),
b AS (SELECT city_id, hotel_name, count(DISTINCT booking_id) AS bookings FROM booking_log WHERE city_id IS NOT NULL GROUP BY ALL),
m AS (SELECT * FROM b ANTI JOIN h USING (city_id, hotel_name))
-- levenshtein() counts bytes here, which are characters as long as names are plain ASCII
SELECT m.*, h.hotel_name AS nearest_name, levenshtein(m.hotel_name, h.hotel_name) AS distance
FROM m LEFT JOIN h ON h.city_id = m.city_id
QUALIFY row_number() OVER (PARTITION BY m.city_id, m.hotel_name ORDER BY distance, nearest_name) = 1
