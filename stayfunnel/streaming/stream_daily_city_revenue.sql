-- Bookings, room nights and revenue per city id and booking day.
SELECT city_id, CAST(ts AS DATE) AS booking_day, count(*) AS bookings,
       CAST(coalesce(sum(room_nights), 0) AS BIGINT) AS room_nights,
       CAST(coalesce(sum(CASE WHEN regexp_matches(trim(booking_amount), '^[+-]?[0-9]+(\.[0-9]+)?$')
                              THEN CAST(trunc(CAST(trim(booking_amount) AS DOUBLE)) AS INTEGER) END), 0) AS BIGINT) AS revenue
FROM (SELECT DISTINCT booking_id, city_id, ts, room_nights, booking_amount FROM booking_log
      WHERE ts IS NOT NULL AND city_id IS NOT NULL) b
GROUP BY 1, 2
