-- The twenty users with most searches and their share of all searches.
WITH s AS (SELECT DISTINCT search_id, user_name, bounced_at, device_id FROM search_log),
u AS (
    SELECT user_name, count(*) AS searches, sum(CASE WHEN bounced_at = 0 THEN 1 ELSE 0 END) AS booked,
           count(DISTINCT device_id) AS devices
    FROM s WHERE user_name IS NOT NULL GROUP BY user_name
)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, user_name) AS INTEGER) AS rank,
       user_name, searches, booked, devices, searches / (SELECT count(*) FROM s) AS share
FROM u ORDER BY searches DESC, user_name LIMIT 20
