WITH b AS (SELECT DISTINCT booking_id, city_id, hotel_name, check_in, check_out,
                  coalesce(CASE WHEN regexp_full_match(trim(booking_amount), '[+-]?[0-9]+(\.[0-9]+)?')
                                THEN trunc(trim(booking_amount)::DOUBLE) END, 0) AS amount
           FROM booking_log WHERE city_id IS NOT NULL AND check_in < check_out),
nights AS (SELECT city_id, hotel_name, amount / (check_out - check_in) AS price,
                  unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY))::DATE AS night FROM b),
per_night AS (SELECT city_id, hotel_name, night, count(*) AS taken, sum(price) AS revenue FROM nights GROUP BY ALL),
per_month AS (SELECT city_id, hotel_name, date_trunc('month', night)::DATE AS month, sum(taken)::BIGINT AS room_nights,
                     max(taken) AS peak_rooms, sum(revenue) AS revenue FROM per_night GROUP BY ALL)
SELECT m.city_id, m.hotel_name, m.month, r.rooms, m.room_nights, m.peak_rooms,
       m.room_nights / (r.rooms * day(last_day(m.month))) AS occupancy, m.revenue,
       m.revenue / (r.rooms * day(last_day(m.month))) AS revenue_per_room
FROM per_month m LEFT JOIN (SELECT DISTINCT * FROM hotel_rooms WHERE rooms >= 1) r
  ON r.city_id = m.city_id AND r.hotel_name = m.hotel_name
