-- Bookings with both dates and a time, one row per booking_id, amount as int (99 if unreadable).
SELECT DISTINCT booking_id, search_id, user_name, ts, check_in, city_name, hotel_name, city_id, check_out,
       room_nights, CAST(coalesce(CASE WHEN regexp_matches(trim(booking_amount), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trunc(CAST(trim(booking_amount) AS DOUBLE)) AS INTEGER) END, 99) AS INTEGER) AS booking_amount
FROM booking_log
WHERE check_out IS NOT NULL AND ts IS NOT NULL AND check_in IS NOT NULL
