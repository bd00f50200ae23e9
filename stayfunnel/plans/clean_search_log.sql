-- Searches with all required fields, one row per search_id, missing booked flag = 1.
SELECT DISTINCT search_id, coalesce(bounced_at, 1) AS bounced_at, user_name, ts, device_id, flavor, check_in,
       num_people, city_name, city_id, num_rooms, check_out, logged_at
FROM search_log
WHERE user_name IS NOT NULL AND city_name IS NOT NULL AND city_id IS NOT NULL
  AND check_in IS NOT NULL AND check_out IS NOT NULL
