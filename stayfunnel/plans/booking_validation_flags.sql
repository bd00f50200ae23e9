-- Per booking: failed checks and validity.
WITH b AS (SELECT DISTINCT * FROM booking_log),
k AS (SELECT DISTINCT city_id || '_' || hotel_name AS hotel_key FROM hotel_map
      WHERE city_id IS NOT NULL AND hotel_name IS NOT NULL),
f AS (
    SELECT booking_id,
           check_in IS NULL OR check_out IS NULL AS missing_dates,
           coalesce(room_nights = 0, false) AS zero_nights,
           coalesce(room_nights < 0, false) AS negative_nights,
           coalesce(room_nights <> check_out - check_in, false) AS nights_mismatch,
           booking_amount IS NULL OR NOT regexp_matches(trim(booking_amount), '^[+-]?[0-9]+(\.[0-9]+)?$') AS bad_amount,
           city_id IS NULL OR (city_id || '_' || hotel_name) NOT IN (SELECT hotel_key FROM k) AS unknown_hotel
    FROM b
)
SELECT *, NOT (missing_dates OR zero_nights OR negative_nights OR nights_mismatch OR bad_amount OR unknown_hotel) AS valid
FROM f
