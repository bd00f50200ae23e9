-- Booking ids in several rows: copies and whether the rows agree.
SELECT booking_id, count(*) AS copies, count(DISTINCT row(booking_id, search_id, user_name, ts, check_in, city_name, hotel_name, city_id, check_out, room_nights, booking_amount)) = 1 AS identical
FROM booking_log GROUP BY booking_id HAVING count(*) >= 2
