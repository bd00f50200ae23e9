-- Per user, the most often booked city id; ties to the greatest id.
WITH c AS (
    SELECT user_name, city_id, count(DISTINCT search_id) AS bookings
    FROM search_log
    WHERE bounced_at = 0 AND user_name IS NOT NULL AND city_id IS NOT NULL
    GROUP BY user_name, city_id
)
SELECT user_name, city_id, bookings FROM (
    SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY bookings DESC, city_id DESC) AS rn
    FROM c) x
WHERE rn = 1
