-- The ingested booking table: one row per booking_id, amount as int (NULL if unreadable).
SELECT DISTINCT booking_id, search_id, user_name, ts, check_in, city_name, hotel_name, city_id, check_out,
       room_nights,
       CASE WHEN regexp_matches(trim(booking_amount), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN CAST(trunc(CAST(trim(booking_amount) AS DOUBLE)) AS INTEGER) END AS booking_amount
FROM booking_log
