-- Bookings, room nights and revenue per month and city type.
WITH b AS (SELECT DISTINCT booking_id, city_id, ts, room_nights, CASE WHEN regexp_matches(trim(booking_amount), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trunc(CAST(trim(booking_amount) AS DOUBLE)) AS INTEGER) END AS amount
           FROM booking_log WHERE ts IS NOT NULL)
SELECT CAST(date_trunc('month', b.ts) AS DATE) AS month, coalesce(c.city_type, 'NA') AS city_type,
       count(*) AS bookings, CAST(coalesce(sum(room_nights), 0) AS BIGINT) AS room_nights,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS revenue, count(amount) AS priced
FROM b LEFT JOIN (SELECT DISTINCT city_id, city_type FROM city_master) c ON b.city_id = c.city_id
GROUP BY 1, 2
