-- Booked stays and arrivals per city and night.
WITH b AS (SELECT DISTINCT booking_id, city_id, check_in, check_out FROM booking_log
           WHERE city_id IS NOT NULL AND check_out > check_in),
n AS (SELECT city_id, check_in, CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM b)
SELECT city_id, night, count(*) AS stays, sum(CASE WHEN night = check_in THEN 1 ELSE 0 END) AS arrivals
FROM n GROUP BY 1, 2
