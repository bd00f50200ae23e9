-- Per city: hotels listed, with uuid, booked hotel names, unmapped bookings.
WITH h AS (SELECT DISTINCT city_id, hotel_name, hotel_uuid FROM hotel_map
           WHERE city_id IS NOT NULL AND hotel_name IS NOT NULL),
hc AS (SELECT city_id, count(DISTINCT hotel_name) AS hotels,
              count(DISTINCT CASE WHEN hotel_uuid IS NOT NULL THEN hotel_name END) AS with_uuid
       FROM h GROUP BY city_id),
b AS (SELECT DISTINCT booking_id, city_id, hotel_name FROM booking_log WHERE city_id IS NOT NULL),
bc AS (SELECT city_id, count(DISTINCT hotel_name) AS booked_hotels,
              sum(CASE WHEN NOT EXISTS (SELECT 1 FROM h WHERE h.city_id = b.city_id AND h.hotel_name = b.hotel_name)
                       THEN 1 ELSE 0 END) AS unmapped_bookings
       FROM b GROUP BY city_id)
SELECT coalesce(hc.city_id, bc.city_id) AS city_id, coalesce(hc.hotels, 0) AS hotels,
       coalesce(hc.with_uuid, 0) AS with_uuid, coalesce(bc.booked_hotels, 0) AS booked_hotels,
       CAST(coalesce(bc.unmapped_bookings, 0) AS BIGINT) AS unmapped_bookings
FROM hc FULL JOIN bc ON hc.city_id = bc.city_id
