-- Bookings and mean nightly price per price band.
WITH b AS (SELECT DISTINCT booking_id, room_nights, booking_amount FROM booking_log),
p AS (SELECT CAST(CASE WHEN regexp_matches(trim(booking_amount), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trunc(CAST(trim(booking_amount) AS DOUBLE)) AS INTEGER) END AS DOUBLE) / NULLIF(room_nights, 0) AS price FROM b)
SELECT CASE WHEN price IS NULL THEN 'NA' WHEN price BETWEEN 0 AND 1000 THEN '0-1000'
            WHEN price BETWEEN 1001 AND 2000 THEN '1001-2000' WHEN price BETWEEN 2001 AND 5000 THEN '2001-5000'
            WHEN price > 5000 THEN '>5000' ELSE 'gap' END AS band,
       count(*) AS bookings, avg(price) AS mean_price
FROM p GROUP BY 1
