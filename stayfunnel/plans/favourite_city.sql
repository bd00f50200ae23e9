-- Per user, the booked city with the greatest id (smallest name among its names).
WITH fav AS (
    SELECT user_name, city_id, city_name FROM (
        SELECT user_name, city_id, city_name,
               row_number() OVER (PARTITION BY user_name
                                  ORDER BY city_id DESC NULLS LAST, city_name ASC NULLS LAST) AS rn
        FROM search_log WHERE bounced_at = 0 AND user_name IS NOT NULL) x
    WHERE rn = 1
)
SELECT user_name, city_id, city_name FROM fav
