-- The three highest-earning hotel names per city id.
WITH b AS (SELECT DISTINCT booking_id, city_id, hotel_name, CASE WHEN regexp_matches(trim(booking_amount), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trunc(CAST(trim(booking_amount) AS DOUBLE)) AS INTEGER) END AS amount FROM booking_log),
h AS (
    SELECT city_id, hotel_name, CAST(sum(amount) AS BIGINT) AS revenue, count(*) AS bookings
    FROM b WHERE city_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT city_id, rank, hotel_name, revenue, bookings FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY city_id ORDER BY revenue DESC, hotel_name) AS INTEGER) AS rank
    FROM h) x
WHERE rank <= 3
