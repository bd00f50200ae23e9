-- Search ids in several rows: copies, first/last arrival, whether the rows agree.
SELECT search_id, count(*) AS copies, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       count(DISTINCT row(search_id, bounced_at, user_name, ts, device_id, flavor, check_in, num_people, city_name, city_id, num_rooms, check_out, logged_at)) = 1 AS identical
FROM search_log GROUP BY search_id HAVING count(*) >= 2
