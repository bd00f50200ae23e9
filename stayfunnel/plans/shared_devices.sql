-- Devices used under several user names.
SELECT device_id, count(DISTINCT user_name) AS users, count(DISTINCT search_id) AS searches
FROM search_log GROUP BY device_id HAVING count(DISTINCT user_name) >= 2
